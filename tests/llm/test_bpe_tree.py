"""The tree reduction gives the ids of a whole-text encoding, whatever the text and wherever it is halved."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm.bpe import LONG_RUN, byte_bpe
from lakeloom.llm.bpe_tree import decode_by_halves, decode_texts, encode_by_halves, encode_texts
from lakeloom.llm.packing import pack

ALPHABETS = [" \n'sdtllavem1!.", "ab ", "  \t\n x", "the and ion ", "日本語é 'a.", "'s!' d", "0123 ab", "   \x1c\x85a\xa0", "=-* \n", "🙂👍 a'"]


def vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_equal_those_of_the_whole_text(name):
    bpe, pick = byte_bpe(vocabulary(name)), random.Random(6)
    for _ in range(8000):
        text = "".join(pick.choices(pick.choice(ALPHABETS), k=pick.randint(0, 40)))
        ids = encode_by_halves(bpe, text, leaf=pick.randint(1, 5))
        assert ids.tolist() == bpe.encode_ordinary(text)
        assert decode_by_halves(bpe, ids, leaf=3).decode() == text


def test_very_long_runs_of_one_character():
    bpe = byte_bpe(vocabulary())
    for text in ("x" * 200_000, "日" * 50_000, "a" + " " * 1_000_000 + "b", "\n" * 1_000_000):
        ids = encode_by_halves(bpe, text)
        assert decode_by_halves(bpe, ids) == text.encode()
        assert np.array_equal(ids, bpe.encode_text(text))


def test_long_white_space_is_encoded_as_the_split_pattern_would():
    bpe = byte_bpe(vocabulary())
    for text in ("a" + " " * LONG_RUN + " b", " " * LONG_RUN, "\t\n" * LONG_RUN + "c d", "a" + " \n" * LONG_RUN + "\n"):
        assert bpe.encode_text(text).tolist() == bpe.encode_ordinary(text)


def test_tables_of_texts(spark):
    # Made-up rows: null, empty and repeated ones, and an extra column named like a result.
    rows = [(1, None), (2, ""), (3, "It's  two\n\nlines"), (3, "It's  two\n\nlines"), (None, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("?"))
    got = decode_texts(encode_texts(docs, vocabulary()), vocabulary()).collect()
    assert sorted((str(r["id"]), bytes(r["content"]).decode()) for r in got) == sorted((str(i), text or "") for i, text in rows)
    bpe = byte_bpe(vocabulary())
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == bpe.encode_ordinary(bytes(r["content"]).decode()) for r in got)
    assert decode_texts(encode_texts(docs.limit(0), vocabulary()), vocabulary()).count() == 0


def test_packing_takes_a_million_blanks(spark):
    text = "a" + " " * 1_000_000 + "b\n"
    pieces = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary()).orderBy("start").collect()
    ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4")
    assert ids[-1] == 0 and byte_bpe(vocabulary()).decode(ids[:-1].tolist()) == text
