"""Byte-pair tokens against the tokenizer library, and the way back."""

import contextlib
import io
import random

import numpy as np
import pytest
import tiktoken

from catshift.llm.byte_pairs import TokenSettings, decode_ids, encode_and_decode, encode_texts, read_ranks

SCHEMA = "doc_id long, text string, ids string, block string, word string"


@pytest.fixture(scope="module")
def settings():
    return TokenSettings(block_chars=2000)


@pytest.fixture(scope="module")
def library(settings):
    return tiktoken.Encoding("same", pat_str=settings.pattern, mergeable_ranks=read_ranks(settings.ranks), special_tokens={})


def test_tokens_equal_the_library_and_decode(spark, settings, library):
    rng = random.Random(2)
    tokens = list(read_ranks(settings.ranks))
    texts = [None, "", " ", "  a  b\n\n c ", "it's we'll I'D", "aaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, "٣٤ 12.5%", "👩‍👩‍👧 naïve", "　\x85 z"]
    texts += [b"".join(rng.choice(tokens) for _ in range(rng.randrange(30))).decode("utf-8", "ignore") for _ in range(300)]
    texts += ["".join(chr(rng.choice((rng.randrange(97, 123), rng.randrange(0x4E00, 0x9FFF), 32))) for _ in range(40))
              for _ in range(100)]
    docs = spark.createDataFrame([(i, text, "x", "b", "w") for i, text in enumerate(texts)], SCHEMA)
    docs = docs.unionByName(docs.where("doc_id = 3")).unionByName(
        spark.createDataFrame([(None, "no id", "x", "b", "w")], SCHEMA))
    found = decode_ids(encode_texts(docs, settings), settings).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert row.decoded == text.encode()
    assert sorted(map(str, encode_and_decode(docs, settings).collect())) == sorted(map(str, found))


def test_no_documents_give_no_tokens(spark, settings):
    assert encode_texts(spark.createDataFrame([], SCHEMA), settings).count() == 0


def test_texts_are_encoded_where_they_are_read(spark, settings):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        encode_texts(spark.createDataFrame([(1, "a b", "x", "b", "w")], SCHEMA), settings).explain()
    assert "MapInArrow" in plan.getvalue() and "Exchange" not in plan.getvalue()
