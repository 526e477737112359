"""Draw documents whose words are distributed like those of a target corpus.

Every text is a bag of word n-grams hashed to a fixed number of buckets. Bucket counts over all documents
and over the target give each bucket a gain, the logarithm of how much likelier it is in the target; a
document's weight is its mean gain. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement in proportion to their importance.

A batch's texts are joined into one, with a byte between them that no text holds, so a single regular
expression pass finds all words. Offsets of the documents then tell which n-grams lie within one of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import numbered, stored
from lakeloom.llm.words import CHUNK_BYTES, row_slices
from lakeloom.operators.numbering import dense_sequence

SENTINEL = b"\xff"
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_GAP = re.compile(rb"[^0-9a-z\x80-\xfe]")


def find_features(texts: list[bytes], largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of 1 to ``largest`` words, the text it is in, and the number of words per text."""
    joined = SENTINEL.join(texts).lower()
    hashes, owners, words_of = [], [], np.zeros(len(texts), np.int64)
    at, first_text, tail = 0, 0, []
    while at < len(joined):
        gap = _GAP.search(joined, min(at + CHUNK_BYTES, len(joined)))
        end = gap.start() if gap else len(joined)
        # The last words of the piece before begin n-grams that end in this one.
        words = tail + _WORDS.findall(joined[at:end])
        known, runs = len(tail), np.fromiter(map(crc32, words), np.uint32, len(words))
        offsets = np.array([i for i in np.flatnonzero(runs == crc32(SENTINEL)) if words[i] == SENTINEL], np.int64)
        begun = np.searchsorted(offsets, np.arange(len(words)), side="left")
        closed = np.searchsorted(offsets, np.arange(len(words)), side="right")
        first_text -= int(np.searchsorted(offsets, known))
        for size in range(1, largest + 1):
            if size > 1:
                longer = (crc32(b" " + word, int(run)) for word, run in zip(words[size - 1:], runs))
                runs = np.fromiter(longer, np.uint32, max(len(words) - size + 1, 0))
            start = np.arange(len(runs))
            # A run with a document's end in it, or one that ended in the piece before, is none.
            inside = (begun[:len(runs)] == closed[size - 1:]) & (start + size > known)
            hashes.append(runs[inside])
            owners.append(begun[:len(runs)][inside] + first_text)
            if size == 1:
                words_of += np.bincount(owners[-1], minlength=len(texts))
        first_text += len(offsets)
        tail = words[len(words) - largest + 1:] if largest > 1 else []
        at = end
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), words_of
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(owners, kind="stable") if largest > 1 else slice(None)
    return hashes[order], owners[order], words_of


def hashed_features(docs: DataFrame, largest: int, buckets: int) -> DataFrame:
    """``id``, ``n_words`` and ``features`` (32-bit buckets, one per n-gram) for each row of (id, text)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                texts = pc.fill_null(rows.column("text"), "").cast(pa.binary()).to_pylist()
                hashes, owners, n_words = find_features(texts, largest)
                found = (hashes % np.uint32(buckets)).astype("<u4")
                ends = np.searchsorted(owners, np.arange(len(texts) + 1))
                features = [found[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n_words), pa.array(features, pa.binary())],
                                                 ["id", "n_words", "features"])

    return docs.mapInArrow(extract, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, features binary")


def count_buckets(features: DataFrame, buckets: int) -> list[int]:
    """How many features fall into each bucket; one partial count per task and bucket is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in the source."""
    n, all_source, all_target = len(source), sum(source), sum(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source, target)], np.int64)


def mean_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a row's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_buffer(), "<u4") for row in batch.column("features")]
            weights = [int(gains[row].sum()) // len(row) if len(row) else 0 for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(map(len, rows), pa.int64()), pa.array(weights, pa.int64())],
                ["id", "n_words", "n_features", "weight"])

    kind = features.schema["id"].dataType.simpleString()
    return features.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, largest: int = 1,
                       buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id``, ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    ``percent`` of the rows with at least ``least_words`` words are drawn, those with the highest scores,
    ties by the smaller id. ``target`` is read in its column ``text_col``. Words are runs of ASCII letters
    and digits and of non-ASCII characters; ASCII letters compare in lower case. Null texts have no words.
    Rows that repeat an id have the same noise and are drawn one by one. An empty target weighs by rarity
    alone; an empty table stays empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = target.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    features = stored(hashed_features(rows, largest, buckets), "hashed-features")
    gains = bucket_gains(count_buckets(features, buckets), count_buckets(hashed_features(wanted, largest, buckets), buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(mean_gains(features, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "importance-scores")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = dense_sequence(eligible, [F.col("score").desc(), F.col("id").asc_nulls_last()], out="rank")
    columns = ["id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
              **options: int) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; see ``rank_by_importance``."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[text_col].alias(text_col))
    drawn = rank_by_importance(texts, target, percent, id_col="row", text_col=text_col, **options).filter("rank is not null")
    return rows.join(drawn.select(F.col("id").alias("row")), "row", "left_semi").select("doc.*")
