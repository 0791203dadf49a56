"""Languages of documents and of the spans inside mixed ones.

The script of each letter narrows the languages it can belong to.  Letter sequences then score
every word for every language, and a Viterbi path with a penalty for switching labels the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catshift.llm.storage import read_columns, store
from catshift.llm.words import mix, text_blocks, word_bounds

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """The models learn from about ``sample_rows`` labelled documents of each language at most,
    and hold ``2**bits`` cells for each.  ``switch`` is the log-likelihood that a change of
    language has to gain."""

    sample_rows: int = 20_000
    bits: int = 16
    switch: float = 15.0


#: First UTF-8 byte from which the letters of a script begin: Latin, Greek, Cyrillic, Armenian
#: and Hebrew, Arabic and its neighbours, Indic and others, kana and Han, Hangul, the rest.
SCRIPT_STARTS = (0x41, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xEA, 0xEE)
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_SCRIPT = np.searchsorted(SCRIPT_STARTS, _BYTES, "right") - 1
_LEADS = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0xC3)


def _cells(data: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """Cell of the three bytes that end at each byte; everything but letters counts as a gap."""
    code = np.where(_LETTER[data], data, 0).astype(np.uint64)
    before, second = np.zeros_like(code), np.zeros_like(code)
    before[1:], second[2:] = code[:-1], code[:-2]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[starts] = second[starts] = 0
    second[starts[starts + 1 < len(code)] + 1] = 0
    return (mix(second << np.uint64(16) | before << np.uint64(8) | code) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood by language and cell, and what a letter of an unlikely script costs."""

    languages: tuple[str, ...]
    cells: np.ndarray
    scripts: np.ndarray
    settings: LanguageSettings


def learn_languages(labelled: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or language don't count.

    Where a language has more than ``sample_rows`` documents, a hash of their ids picks them.
    """
    size = 1 << settings.bits
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    totals = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((0, size)), np.zeros((0, 256)), settings)
    share = F.lit(1.0)
    for language in languages:
        if totals[language] > settings.sample_rows:
            share = F.when(F.col("lang") == language, settings.sample_rows / totals[language]).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), size + 256), np.int64)
        for batch in batches:
            for row, language in enumerate(languages):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, data, bounds in text_blocks(pc.utf8_lower(texts)):
                    sums[row, :size] += np.bincount(_cells(data, bounds, settings.bits), minlength=size)
                    sums[row, size:] += np.bincount(data, minlength=256)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums.ravel()[found])], ["cell", "n"])

    found = (picked.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    sums = np.zeros(len(languages) * (size + 256))
    sums[found["cell"].to_numpy()] = found["n"].to_numpy()
    sums = sums.reshape(len(languages), -1)
    cells = np.log((sums[:, :size] + 0.5) / (sums[:, :size].sum(1, keepdims=True) + 0.5 * size))
    letters = np.stack([sums[:, size:][:, _LEADS & (_SCRIPT == script)].sum(1)
                        for script in range(len(SCRIPT_STARTS))], 1)
    usual = letters >= 0.001 * letters.sum(1, keepdims=True)
    usual |= ~usual.any(0)
    cost = np.where(_LEADS, np.where(usual, 0.0, -10.0)[:, _SCRIPT], 0.0)
    return LanguageModel(languages, (cells - cells.mean(0)).astype(np.float32), cost.astype(np.float32), settings)


def label_words(scores: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word on the best path through ``scores`` (words by languages)."""
    best = int(scores.sum(0).argmax())
    if scores.shape[1] == 1:
        return np.full(len(scores), best)
    # A path that leaves best pays at least one switch for each stretch in another language, so
    # it can only win if some stretch gains more than that in one of them.
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, best:best + 1], axis=0, out=gain[1:])
    if (gain - np.minimum.accumulate(gain)).max() <= switch:
        return np.full(len(scores), best)
    came, total = [], [0.0] * scores.shape[1]
    for score in scores.tolist():
        top = max(total)
        lead, least = total.index(top), top - switch
        came.append([label if value >= least else lead for label, value in enumerate(total)])
        total = [(value if value >= least else least) + gained for value, gained in zip(total, score)]
    labels = np.empty(len(scores), np.int64)
    label = total.index(max(total))
    for word in range(len(scores) - 1, -1, -1):
        labels[word] = label
        label = came[word][label]
    return labels


def _word_scores(data: np.ndarray, bounds: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    begins, ends = word_bounds(data, bounds)
    cells = _cells(data, bounds, model.settings.bits)
    scores = np.empty((len(begins), len(model.languages)))
    prefix = np.zeros(len(data) + 1)
    for row in range(len(model.languages)):
        np.cumsum(model.cells[row][cells] + model.scripts[row][data], dtype=np.float64, out=prefix[1:])
        scores[:, row] = prefix[ends] - prefix[begins]
    return scores, np.searchsorted(begins, bounds)


_FOUND = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``lang_pred, score, spans`` for every row of ``docs`` (doc_id, text).

    ``spans`` labels runs of words (end exclusive), ``lang_pred`` is the language of most words,
    and ``score`` their share.  A text that is null or has no letter is ``und`` with score 0 and
    no spans, as is every text if the model knows no language.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch["text"]
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(False)
            predicted, shares = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, data, bounds in text_blocks(pc.utf8_lower(texts)) if model.languages else ():
                scores, at = _word_scores(data, bounds, model)
                for row in np.flatnonzero(lettered[first:first + len(at) - 1]):
                    labels = label_words(scores[at[row]:at[row + 1]], model.settings.switch)
                    counts = np.bincount(labels)
                    best = int(counts.argmax())
                    predicted[first + row] = model.languages[best]
                    shares[first + row] = counts[best] / len(labels)
                    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
                    spans[first + row] = [{"start": a, "end": b, "lang": model.languages[labels[a]]}
                                          for a, b in zip(cuts, cuts[1:])]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in keep), pa.array(predicted, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, kind)], [*keep, "lang_pred", "score", "spans"])

    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(_FOUND)])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(identify, schema)


def held_out():
    """Whether a document is set aside for testing: the checksum of its id is a multiple of 5."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of an export folder, learned from those not held out."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    found = store(identify_languages(docs, model), "languages")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
