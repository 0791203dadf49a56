"""URL filtering: host and path rules first, a character language-model ratio for the rest.

Two variable-order Markov models over URL characters, one of accepted and one of rejected URLs,
are learned from the URLs that the rules decide.  A URL without a rule is allowed if its
log-likelihood difference per character reaches a threshold calibrated on held-out ruled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from catshift.llm.storage import read_columns, store
from catshift.llm.words import mix, text_blocks

#: (verdict, host and path); a rule also covers the host's subdomains, and the longest wins.
DEFAULT_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                 ("block", "net/es/"), ("block", "net/fr/"))
VERDICTS = ("allow", "block")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def apply_rules(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``host, path, rule, ruled``: the longest fitting rule and its verdict, else nulls."""
    host, path = split_url(F.col("url"))
    rule = ruled = F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda rule: len(rule[1])):
        name, _, start = text.partition("/")
        fits = (((F.col("host") == name) | F.col("host").endswith(f".{name}"))
                & F.col("path").startswith(f"/{start}"))
        rule, ruled = (F.when(fits, F.lit(new)).otherwise(old) for new, old in ((text, rule), (verdict, ruled)))
    return urls.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "ruled": ruled})


@dataclass(frozen=True)
class UrlModelSettings:
    """``order`` characters of context at most.  ``prior`` is the weight of the next shorter
    context."""

    order: int = 5
    prior: float = 1.0


def _contexts(urls: pa.Array, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: first row, bounds, and hashes by order, kind (context, context with next byte)
    and byte.  Contexts stop at the start of their URL."""
    for first, data, bounds in text_blocks(urls):
        data = data.astype(np.uint64) + np.uint64(1)
        place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        context = np.zeros(len(data), np.uint64)
        found = np.empty((order + 1, 2, len(data)), np.uint64)
        for length in range(order + 1):
            if length:
                before = np.zeros(len(data), np.uint64)
                before[length:] = data[:-length]
                context = context * np.uint64(257) + np.where(place >= length, before, np.uint64(0))
            found[length, 0] = mix(context * np.uint64(8) + np.uint64(length))
            found[length, 1] = mix(found[length, 0] + data)
        yield first, bounds, found.view(np.int64)


def learn_url_model(labelled: DataFrame, settings: UrlModelSettings = UrlModelSettings()) -> DataFrame:
    """``context, allow, block``: how often the URLs of each verdict in ``labelled`` (url, ruled)
    hold each context.  The table grows with the variety of the URLs; nothing is left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for verdict in VERDICTS:
                urls = batch.column(0).filter(pa.compute.equal(batch.column(1), verdict))
                for _, _, found in _contexts(urls, settings.order):
                    contexts, n = np.unique(found, return_counts=True)
                    counts = [pa.array(n if verdict == label else np.zeros_like(n)) for label in VERDICTS]
                    yield pa.RecordBatch.from_arrays([pa.array(contexts), *counts], ["context", *VERDICTS])

    return (labelled.select("url", "ruled").mapInArrow(count, "context long, allow long, block long")
            .groupBy("context").agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS)))


def _scores(urls: pa.Array, known: np.ndarray, counts: np.ndarray, settings: UrlModelSettings) -> np.ndarray:
    """Log-likelihood as accepted minus as rejected, per byte; 0 for an empty URL.

    ``known`` holds sorted contexts and ``counts`` a row for each verdict, both with a last entry
    for contexts never seen."""
    scores = np.zeros(len(urls))
    for first, bounds, found in _contexts(urls, settings.order):
        chance = np.full((2, bounds[-1]), 1 / 256)
        for pair in found:
            at = np.searchsorted(known[:-1], pair)
            seen, followed = counts[:, np.where(known[at] == pair, at, len(known) - 1)].swapaxes(0, 1)
            chance = (followed + settings.prior * chance) / (seen + settings.prior)
        total = np.concatenate([[0.0], np.cumsum(np.log(chance[0]) - np.log(chance[1]))])
        length = np.diff(bounds)
        scores[first:first + len(length)] = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(length, 1)
    return scores


def score_urls(urls: DataFrame, model: DataFrame, settings: UrlModelSettings = UrlModelSettings()) -> DataFrame:
    """``urls`` (url, part and others) with ``score``: how much likelier it is among accepted URLs.

    ``part`` names groups of some thousand URLs.  Each group fetches the counts of its own
    contexts by a join, so the model may be larger than any task's memory.  Both sides hold far
    more rows than the stored URLs suggest to Spark; the hint keeps it from broadcasting one.
    """

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pa.compute.unique(batch.column(0)).to_pylist():
                own = batch.column(1).filter(pa.compute.equal(batch.column(0), part))
                contexts = [np.unique(found) for _, _, found in _contexts(own, settings.order)]
                contexts = np.unique(np.concatenate(contexts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(contexts), part)), pa.array(contexts)], ["part", "context"])

    counts = (urls.select("part", "url").mapInArrow(needed, "part long, context long")
              .join(model.hint("merge"), "context").select("part", "context", *VERDICTS))

    def score(urls: pa.Table, counts: pa.Table) -> pa.Table:
        known, first = np.unique(counts["context"].to_numpy(), return_index=True)
        seen = np.zeros((2, len(known) + 1))
        for row, verdict in enumerate(VERDICTS):
            seen[row, :-1] = counts[verdict].to_numpy()[first]
        found = _scores(urls["url"].combine_chunks(), np.append(known, 0), seen, settings)
        return urls.append_column("score", pa.array(found))

    schema = StructType([*urls.schema, StructField("score", DoubleType())])
    return urls.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(score, schema)


def filter_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                settings: UrlModelSettings = UrlModelSettings()) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``urls`` (page_id, url).

    ``rule`` is null where no rule fits; the models then decide.  Four fifths of the ruled URLs
    train the models, the rest calibrate the threshold: the score with the fewest errors, both
    verdicts weighing alike.  With ruled URLs of one verdict or none, the threshold is 0.  A null
    URL scores 0 like an empty one.  Repeated rows are judged alike; other columns are ignored.
    """
    part = F.shiftright(F.monotonically_increasing_id(), 13)
    ruled = store(apply_rules(urls.select("page_id", "url"), rules).withColumn("part", part), "ruled-urls")
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    labelled = ruled.where("ruled IS NOT NULL")
    scored = store(score_urls(ruled, learn_url_model(labelled.where(~held_out), settings), settings), "scored-urls")
    threshold = _threshold(scored.where("ruled IS NOT NULL").where(held_out))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")


def _threshold(labelled: DataFrame, width: float = 0.01, limit: float = 6.0) -> float:
    """The multiple of ``width`` within ``limit`` that splits the verdicts best."""
    place = F.round(F.least(F.greatest(F.col("score"), F.lit(-limit)), F.lit(limit)) / width).cast("int")
    rows = labelled.groupBy(place.alias("place")).agg(
        *(F.count_if(F.col("ruled") == verdict).alias(verdict) for verdict in VERDICTS)).orderBy("place").collect()
    allowed, blocked = (sum(row[verdict] for row in rows) for verdict in VERDICTS)
    if not allowed or not blocked:
        return 0.0
    best, error, missed, caught = 0.0, 2.0, 0, 0
    for row in rows:
        new = missed / allowed + 1 - caught / blocked
        if new < error:
            best, error = (row["place"] - 0.5) * width, new
        missed, caught = missed + row["allow"], caught + row["block"]
    return best


def url_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page of an export folder."""
    return filter_urls(read_columns(spark, tables_dir, "pages", "page_id", "url"))
