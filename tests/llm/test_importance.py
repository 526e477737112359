"""Importance resampling against a word-by-word version in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import importance
from lakeloom.llm.importance import draw_like, find_features, rank_by_importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, largest: int) -> list[int]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower)
    return [crc32(" ".join(words[i:i + n]).encode()) for n in range(1, largest + 1) for i in range(len(words) - n + 1)]


def expected_rows(docs: list[tuple], target: list[str], buckets: int, largest: int) -> dict:
    found = {i: features(text, largest) for i, text in docs}
    source = Counter(f % buckets for own in found.values() for f in own)
    wanted = Counter(f % buckets for text in target for f in features(text, largest))
    s, t, rows = source.total(), wanted.total(), {}
    for i, own in found.items():
        gains = [math.floor(1000 * math.log((wanted[f % buckets] + 1) * (s + buckets) / ((source[f % buckets] + 1) * (t + buckets))))
                 for f in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i, text in docs if len(features(text, 1)) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(eligible[:len(eligible) * 10 // 100], 1):
        rows[i][3] = rank
    return rows


def made_up_texts(n: int) -> list[tuple]:
    pick = random.Random(8)
    kinds = ["alpha Beta gamma, delta ", "Éa ßb 日本 x9 ", "noise-words [here] "]
    texts = []
    for i in range(n):
        words = pick.choices(kinds[i % 3].split(), k=pick.randint(0, 60))
        texts.append((i, "".join(word + pick.choice([" ", "\n", "_", "... "]) for word in words)))
    return texts + [(n, None), (n + 1, ""), (n + 2, "one"), (n + 3, "long " * 4000)]


@pytest.mark.parametrize("largest", [1, 3])
def test_ranks_match_plain_python(spark, largest):
    docs, target = made_up_texts(300), ["alpha beta gamma", None, "Gamma delta x9"]
    got = rank_by_importance(spark.createDataFrame(docs, "doc_id long, text string").withColumn("weight", F.lit("?")),
                             spark.createDataFrame([(t,) for t in target], "text string"), buckets=97, largest=largest)
    assert {r["id"]: list(r)[1:] for r in got.collect()} == expected_rows(docs, target, 97, largest)


def test_features_across_pieces_and_texts(monkeypatch):
    monkeypatch.setattr(importance, "CHUNK_BYTES", 7)
    texts = ["a b c", "", "d", "e-F g h i j k", "ÿ ÿÿ", "l"]
    hashes, owners, n_words = find_features([t.encode() for t in texts], 3)
    for i, text in enumerate(texts):
        assert sorted(hashes[owners == i].tolist()) == sorted(features(text, 3)) and n_words[i] == len(features(text, 1))


def test_drawn_rows_are_like_the_target(spark):
    docs = spark.createDataFrame(made_up_texts(600), "doc_id long, text string")
    target = spark.createDataFrame([("alpha beta gamma delta " * 200,)], "text string")
    drawn = draw_like(docs, target)
    assert drawn.columns == docs.columns and drawn.filter("doc_id % 3 = 0").count() > 0.9 * drawn.count() > 0
    assert draw_like(docs.limit(0), target).count() == 0 and draw_like(docs, target.limit(0)).count() == drawn.count()
