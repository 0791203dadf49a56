"""Document operators against brute force on small made-up rows, odd ones included."""

import hashlib
import random
import time
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from catshift.llm.embedding_duplicates import near_duplicate_vectors
from catshift.llm.exact_duplicates import EXACT_DUPLICATE_SQL, DigestIndex, mark_exact_duplicates
from catshift.llm.language import identify_languages, label_words, learn_languages
from catshift.llm.mixing import mix_sources, mixed_documents
from catshift.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from catshift.llm.packing import PackingSettings, hilbert_keys, pack_documents
from catshift.llm.personal_data import find_personal_data, mark_personal_data
from catshift.llm.repeated_passages import PassageSettings, remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, node string, size long, band string"


def table(spark, texts, lang=None, source="a"):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, text, lang, source, "n", 7, "b") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented(seed, length, words=40):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(words)}" for _ in range(length))


def edited(text, places):
    words = text.split()
    for place in places:
        words[place] = f"x{place}"
    return " ".join(words)


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def components(nodes, linked):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def texts():
    base = invented(1, 120, 5000)
    near = [edited(base, random.Random(i).sample(range(120), 1 + i % 9)) for i in range(40)]
    return [None, "", " \t\n", "one two", "One TWO", "one two three", base, base.upper(), *near,
            invented(2, 3000, 9000), invented(3, 60, 900)]


@pytest.mark.parametrize("small_bucket,block", [(8, 512), (1, 7)])
def test_near_duplicates_match_brute_force(spark, texts, small_bucket, block):
    sets = [shingles(text) for text in texts]

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both and 100 * both >= 75 * len(sets[a] | sets[b])

    expected = components(range(len(texts)), linked)
    settings = NearDuplicateSettings(small_bucket=small_bucket, block=block)
    for row in near_duplicates(table(spark, texts), settings).collect():
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == expected[row["doc_id"]]
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_exact_duplicates_and_a_later_batch(spark, scratch, texts):
    docs = table(spark, [*texts, "a", "a ", None])
    index = DigestIndex(spark, f"{scratch}/index", 4)
    got = mark_exact_duplicates(docs, index).toPandas().sort_values("doc_id", ignore_index=True)
    documents = docs.toPandas()
    expected = duckdb.sql(EXACT_DUPLICATE_SQL).df().sort_values("doc_id", ignore_index=True)
    assert documents is not None and got.values.tolist() == expected[got.columns].values.tolist()
    entries = index.rows().count()
    later = DigestIndex(spark, f"{scratch}/index", 4)
    batch = spark.createDataFrame([(900, "a"), (901, "new"), (902, "new")], "doc_id long, text string")
    kept = {row["doc_id"]: (row["keep_id"], row["kept"]) for row in mark_exact_duplicates(batch, later).collect()}
    assert kept == {900: (len(texts), False), 901: (902, False), 902: (902, True)}
    assert later.rows().count() == entries + 1


def test_repeated_passages_match_brute_force(spark, texts):
    copied = invented(9, 50, 800)
    texts = [*texts, f"{invented(4, 30)} {copied} {invented(5, 30)}", f"{copied} end", "la " * 50, invented(6, 300, 2)]
    words = [(text or "").encode().split() for text in texts]
    size = 12
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    settings = PassageSettings(words=size, node=4)
    for row in remove_repeated_passages(table(spark, texts), settings).collect():
        own = words[row["doc_id"]]
        gone = {i + j for i in range(len(own) - size + 1) if seen[tuple(own[i:i + size])] > 1 for j in range(size)}
        kept = b" ".join(word for i, word in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["kept_text"] == kept.decode() and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_passages_of_rows_with_null_and_repeated_ids(spark):
    shared, own = invented(1, 20, 900), invented(2, 30, 900)
    rows = [(None, f"a {shared} b"), (None, own), (3, f"{shared} c"), (3, None), (3, f"{invented(3, 40, 900)} d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(docs, PassageSettings(words=12, node=4)).select("doc_id", "kept_text").collect()
    kept = [(None, "a b"), (None, own), (3, "c"), (3, ""), rows[-1]]
    assert sorted(map(tuple, got), key=str) == sorted(kept, key=str)


def test_personal_data_spans():
    # Invented addresses and numbers.
    text = "é a.b@mail.example.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (555) 010-9999 IBAN: XY12 3456 7890"
    found = [text[start:end] for _, start, end in find_personal_data(text)]
    assert found == ["a.b@mail.example.org", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999", "XY12 3456 7890"]
    assert not find_personal_data("Version 3.0, chapter 12, @ home + 5 lessons no 7") and not find_personal_data("")
    assert not find_personal_data("0" * 10_000 + ".1.1.999")


def test_account_numbers_behind_cues_of_any_case():
    # Invented numbers and a bank's published sample IBAN.
    for cue, number in [("IBAN:", "GB29 NWBK 6016 1331 9268 19"), ("iban", "GB29NWBK60161331926819"),
                        ("Social Security Number", "000-12-3456"), ("Account Number:", "12345678"),
                        ("PassPort No", "X1234567")]:
        text = f"İ {cue} {number} BIC"
        assert [text[a:b] for kind, a, b in find_personal_data(text) if kind == 4] == [number]
    assert not [span for span in find_personal_data("IBAN: GB28 NWBK 6016 1331 9268 19") if span[0] == 4]


def test_packing_round_trip(spark, texts):
    settings = PackingSettings(length=64)
    tokenizer = Tokenizer.from_file(settings.tokenizer)
    texts = [*texts, "a\n  b  c\x1cd  ", "  <|endoftext|> it's 12 你好!\n\n x", " " * 1_500_000 + "x"]
    pieces = pack_documents(table(spark, texts), settings).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)]
    assert pieces.doc_id.nunique() == len(texts)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 64


def test_hilbert_neighbours_are_adjacent():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(points, 3)
    path = points[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_near_duplicate_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((6, 16))
    vectors = [(base[i % 6] + 0.12 * (i % 5) * draw.standard_normal(16)).astype(np.float32).tolist() for i in range(90)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, vector, "x") for i, vector in enumerate([*vectors, *odd])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies string"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = components(range(90), lambda a, b: near[a, b])
    for row in got.collect():
        known = row["vec_id"] < 90
        assert row["n_links"] == (near[row["vec_id"]].sum() - 1 if known else 0)
        assert row["component_id"] == (expected[row["vec_id"]] if known else row["vec_id"])


def test_languages_of_mixed_texts(spark):
    english, german = "the weather is nice and they think that this was the other thing", \
        "das wetter ist heute sehr schön und wir gehen nicht über die strasse"
    docs = table(spark, [english] * 3, "en").unionByName(table(spark, [german] * 3, "de"))
    model = learn_languages(docs)
    rows = {row["doc_id"]: row for row in identify_languages(
        table(spark, [english, german, f"{english} {english} {german}", None, "", "12 + 3", "GEHEN WIR ÜBER"]), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(7)] == ["en", "de", "en", "und", "und", "und", "de"]
    assert [(s["start"], s["end"], s["lang"]) for s in rows[2]["spans"]] == [(0, 26, "en"), (26, 39, "de")]
    assert identify_languages(docs, learn_languages(docs.limit(0))).select("lang_pred").distinct().collect()[0][0] == "und"


def test_constant_path_is_the_best_path():
    draw = np.random.default_rng(1)
    for _ in range(50):
        scores = draw.normal(0, 2, (8, 3))
        labels = label_words(scores, 3.0)
        paths = np.stack(np.meshgrid(*[np.arange(3)] * 8), -1).reshape(-1, 8)
        totals = scores[np.arange(8), paths].sum(1) - 3.0 * (np.diff(paths, axis=1) != 0).sum(1)
        assert np.isclose(totals.max(), scores[np.arange(8), labels].sum() - 3.0 * (np.diff(labels) != 0).sum())


def test_mix_meets_targets_and_reruns_agree(spark):
    sizes = {"a": 300, "b": 40, None: 400}
    rows = [(f"{source}", n, source) for source, count in sizes.items() for n in range(count)]
    docs = spark.createDataFrame([(i, invented(i, n % 37), source) for i, (_, n, source) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    plan = mix_sources(docs).toPandas()
    again = mix_sources(docs.repartition(7)).toPandas()
    assert plan.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    plan = plan.merge(docs.select("doc_id", "source").toPandas())
    total, by = plan["size"].sum(), plan.groupby("source", dropna=False)
    small = 3 * plan[plan.source == "b"]["size"].sum()
    targets = {"a": (total - small) / 4, "b": small}
    for source, own in by:
        target = targets.get(source, (total - small) * 3 / 4)
        assert np.isclose(own.target.iloc[0], target) and abs(own.taken.sum() - target) <= 1
    assert (plan.taken <= 3 * plan["size"]).all()
    mixed = mixed_documents(docs).toPandas()
    assert sum(len(text.split()) for text in mixed.text) == plan.taken.sum() and list(mixed.columns) == docs.columns


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, mark_personal_data, pack_documents,
                                      mix_sources, mixed_documents])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_empty_vectors_and_index(spark, scratch):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(empty).count() == 0
    assert mark_exact_duplicates(table(spark, []), DigestIndex(spark, f"{scratch}/index", 4)).count() == 0


def stages(spark, docs, count):
    for _, stage in corpus_pipeline.STAGES[:count]:
        docs = stage(spark, docs, "")
    return docs


def test_stages_keep_one_row_of_each_text_whatever_its_id(spark):
    texts = [invented(seed, 60, 5000) for seed in range(5)]
    ids = [(1, 0), (1, 0), (2, 0), (None, 1), (None, 1), (None, 2), (7, 3), (7, 4), (None, 3)]
    docs = spark.createDataFrame([(i, texts[text], "en", "a", 1) for i, text in ids],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert stages(spark, docs, 1).count() == len(ids)
    expected = sorted([(2, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4])], key=str)
    for count in (2, 3, 4):
        assert sorted(map(tuple, stages(spark, docs, count).select("doc_id", "text").collect()), key=str) == expected


def test_texts_without_any_language_label_stay(spark):
    docs = table(spark, ["some words", "123 +", None, "", "ещё"])
    assert {(row["doc_id"], row["lang"]) for row in stages(spark, docs, 1).collect()} == {(0, "und"), (4, "und")}


def test_many_account_cues_take_linear_time():
    start = time.process_time()
    assert find_personal_data("iban gb29 " * 50_000) == []
    assert time.process_time() - start < 30
