"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector, and a word's learned vector is the sum of
the random vectors of the words around it in all documents. Each token counts as two words: its letters, and its
*form* (letter case, punctuation around it, whether it repeats the token before). A document's features
are the means of its words' vectors. A two-layer network turns them into a probability, and a temperature
fitted on rows set aside makes that probability match observed frequencies.

Words share a fixed number of table rows, so the word vectors have one size for any corpus and each task
contributes a bounded partial sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import numbered, stored
from lakeloom.llm.words import CHUNK_BYTES, WORD_BYTES, mix, powers, row_slices, text_bytes

LETTER_ROWS, FORM_ROWS, WIDTH = 3072, 1024, 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_kinds() -> np.ndarray:
    """1 for lower case and non-ASCII, 2 for upper case, 3 for digits, 0 for other bytes."""
    kinds = np.zeros(256, np.uint8)
    kinds[0x61:0x7B] = kinds[0x80:] = 1
    kinds[0x41:0x5B], kinds[0x30:0x3A] = 2, 3
    return kinds


BYTE_KINDS = _byte_kinds()
_BLANK = np.zeros(256, bool)
_BLANK[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each white-space separated token's letters and form, and tokens per text."""
    data, offsets = text_bytes(column)
    solid = ~_BLANK[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    begun = offsets[:-1][offsets[:-1] < len(data)]
    opens[begun] = solid[begun]
    starts = np.flatnonzero(opens)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), counts
    data = data[solid]
    first = np.flatnonzero(opens[solid])
    lengths = np.diff(first, append=len(data))
    place = np.arange(len(data)) - np.repeat(first, lengths)
    power = powers(_BASE, int(lengths.max()))[place]
    word, kind = WORD_BYTES[data], BYTE_KINDS[data]
    letters = mix(np.add.reduceat(word * power, first))
    marks = np.add.reduceat(np.where(word == 0, data, 0) * np.uint64(0x100000001B3), first)
    upper = np.minimum(np.add.reduceat((kind == 2).astype(np.int64), first), 2)
    lower = np.minimum(np.add.reduceat((kind == 1).astype(np.int64), first), 1)
    digit = np.minimum(np.add.reduceat((kind == 3).astype(np.int64), first), 1)
    same = np.zeros(len(first), np.int64)
    same[1:] = letters[1:] == letters[:-1]
    heads = np.cumsum(counts)[:-1]
    same[heads[heads < len(same)]] = 0
    form = mix(marks + (upper + 3 * lower + 6 * digit + 12 * same).astype(np.uint64) * _BASE)
    return ((letters % np.uint64(LETTER_ROWS)).astype(np.int64),
            (form % np.uint64(FORM_ROWS)).astype(np.int64) + LETTER_ROWS, counts)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Learned vectors (table rows x ``WIDTH``) from the neighbours of every token of all texts."""
    n = LETTER_ROWS + FORM_ROWS
    row_hash = mix(np.arange(1, n + 1, dtype=np.uint64))
    dimension = (row_hash % np.uint64(WIDTH)).astype(np.int64)
    sign = np.where(row_hash >> np.uint64(63), 1.0, -1.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * WIDTH)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                letters, form, counts = tokens(rows.column("text"))
                owner = np.repeat(np.arange(len(counts)), counts)
                joined = owner[1:] == owner[:-1]
                for word, near in ((letters, letters), (form, form), (letters, form)):
                    for a, b in ((word[1:], near[:-1]), (word[:-1], near[1:])):
                        a, b = a[joined], b[joined]
                        total += np.bincount(a * WIDTH + dimension[b], sign[b], n * WIDTH)
        used = np.flatnonzero(total.reshape(n, WIDTH).any(axis=1))
        values = total.reshape(n, WIDTH)[used].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *(pa.array(values[:, i].copy()) for i in range(WIDTH))],
            ["word", *(f"v{i}" for i in range(WIDTH))])

    columns = [f"v{i}" for i in range(WIDTH)]
    partial = texts.mapInArrow(add_up, "word int, " + ", ".join(f"{c} long" for c in columns))
    sums = partial.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    vectors = np.zeros((n, WIDTH), np.float32)
    vectors[sums["word"].to_numpy()] = sums[columns].to_numpy(np.float64)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(length, 1)


def document_features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Per row of (id, text): means of the letters' and the forms' vectors, and the text's length."""
    kind = docs.schema["id"].dataType.simpleString()

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text", CHUNK_BYTES):
                letters, form, counts = tokens(rows.column("text"))
                out = np.zeros((len(counts), 2 * WIDTH + 1), np.float32)
                full = counts > 0
                first = (np.cumsum(counts) - counts)[full]
                if len(first):
                    out[full, :WIDTH] = np.add.reduceat(vectors[letters], first, axis=0)
                    out[full, WIDTH:-1] = np.add.reduceat(vectors[form], first, axis=0)
                    out[full, :-1] /= counts[full, None]
                out[:, -1] = np.log1p(counts) / 10
                ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * out.shape[1])
                features = pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), features], ["id", "features"])

    return docs.mapInArrow(pool, f"id {kind}, features array<float>")


class Network:
    """A two-layer network with standardized inputs and a calibrated temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        order = random.permutation(len(x))
        held, fit = order[:len(x) // 5], order[len(x) // 5:]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = (x - self.mean) / self.scale
        self.layers = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
                       random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
        first, second = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        self.temperature, step = 1.0, 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
                inner = np.tanh(z[rows] @ self.layers[0] + self.layers[1])
                error = (_sigmoid(inner @ self.layers[2] + self.layers[3]) - y[rows]) / max(len(rows), 1)
                back = error[:, None] * self.layers[2] * (1 - inner**2)
                slopes = [z[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
                step += 1
                for p, slope, m, v in zip(self.layers, slopes, first, second):
                    slope = slope + 1e-4 * p
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            raw, choices = self.raw(x[held]), np.geomspace(0.5, 20, 60)
            loss = [np.logaddexp(0, np.where(y[held] > 0, -raw, raw) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return np.tanh(z @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """(``id``, ``score``) for each row: the probability, from the text alone, that its label is 1.

    ``labels`` (``id_col``, ``label_col``) are the rows to learn from; rows with a null label or an
    unknown id are ignored, and the network is fitted on at most ``max_labelled`` of them, the least by a
    hash of the id. The word vectors come from all texts. Null and empty texts are scored like any text
    without words; rows that repeat an id are scored one by one; without any usable label every score is 0.5.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = stored(document_features(rows, word_vectors(rows.select("text"))), "document-features")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).filter(
        "label is not null")
    labelled = stored(features.join(known, "id"), "labelled-features")
    # Only about as many rows as wanted pass this bound, so no task sends a whole sample of its own.
    share = min(1.0, 1.5 * max_labelled / max(labelled.count(), 1))
    least = F.xxhash64("id") <= int(2**64 * share) - 2**63 if share < 1 else F.lit(True)
    sample = labelled.filter(least).orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled).toPandas()
    if not len(sample):
        return features.select("id", F.lit(0.5).alias("score"))
    network = Network(np.stack(sample["features"]).astype(np.float64), sample["label"].to_numpy())

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(network.score(np.stack(column).astype(np.float64)) if len(column) else [], dtype="float64")

    return features.select("id", score("features").alias("score"))


def held_out(id_col: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the corpus that no model learns from."""
    return F.crc32(id_col.cast("string").cast("binary")) % parts == part


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns.

    Every row is judged by its own text, also where ids repeat or are null.
    """
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"))
    known = texts.select("row", "doc_id").join(labels.select("doc_id", "quality"), "doc_id").select("row", "quality")
    rejected = score_quality(texts, known, id_col="row").filter(F.col("score") < threshold).select(F.col("id").alias("row"))
    return rows.join(rejected, "row", "left_anti").select("doc.*")
