"""Near-duplicate documents by DartMinHash signatures, banded joining and exact verification.

Every shingle throws darts at random places of an endless strip (its *region*, as wide as its weight);
the places depend only on the shingle. Each dart carries a rank and one of ``k`` coordinates, and a text's
signature holds the earliest dart per coordinate. Two signatures agree in a coordinate with probability
equal to the weighted Jaccard similarity. Only darts up to a rank that shrinks with the text's total
weight can matter, so a long text costs little more than one look at each shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeloom.llm.components import connected_components
from lakeloom.llm.storage import numbered, stored
from lakeloom.llm.words import hash_words, mix, row_slices, sequence_hashes, word_shingles

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(seed: np.ndarray) -> np.ndarray:
    """A number in (0, 1] for each seed."""
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def dart_signatures(elements: np.ndarray, rows: np.ndarray, n_rows: int, k: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures (``n_rows`` x ``k``) of weighted sets given as (element, row, weight).

    Without weights every element weighs 1, and repeating it changes nothing. A row without elements
    gets zeros.
    """
    size = np.bincount(rows, weights, n_rows)
    cell = np.zeros(len(elements))
    if weights is not None:
        # A region is cut into cells of width 1; the last one may be covered in part.
        cells = np.ceil(weights).astype(np.int64)
        cell = (np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)).astype(np.float64)
        elements, rows, weights = (np.repeat(x, cells) for x in (elements, rows, weights))
        elements = mix(elements + cell.astype(np.uint64) * _STEP)
    signature = np.zeros((n_rows, k), np.uint64)
    limit = k * (math.log(k) + 2) / np.maximum(size, 1e-9)
    pending = size > 0
    while pending.any():
        live = np.flatnonzero(pending[rows])
        seed, row, rank = elements[live], rows[live], np.zeros(len(live))
        slots, ranks, darts = [], [], []
        while len(seed):
            seed = seed + _STEP
            rank = rank - np.log(_uniform(seed))
            near = rank < limit[row]
            seed, row, rank, live = seed[near], row[near], rank[near], live[near]
            dart = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            slot = row * k + (dart % np.uint64(k)).astype(np.int64)
            if weights is not None:
                hit = cell[live] + _uniform(~seed) <= weights[live]
                slots.append(slot[hit]), ranks.append(rank[hit]), darts.append(dart[hit])
            else:
                slots.append(slot), ranks.append(rank), darts.append(dart)
        slot, rank, dart = (np.concatenate(x) for x in (slots, ranks, darts))
        earliest = np.full(n_rows * k, np.inf)
        np.minimum.at(earliest, slot, rank)
        first = rank == earliest[slot]
        signature.reshape(-1)[slot[first]] = dart[first]
        # Rarely a coordinate has no dart yet; such rows look further.
        pending &= np.isinf(earliest).reshape(n_rows, k).any(axis=1)
        limit = limit * 2
    return signature


def counted(elements: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(element, row, count) of the distinct elements of each row, in row order."""
    order = np.lexsort((elements, rows))
    elements, rows = elements[order], rows[order]
    first = np.flatnonzero(np.append(True, (elements[1:] != elements[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)])
    return elements[first], rows[first], np.diff(first, append=len(rows))


def text_signatures(docs: DataFrame, shingle: int, bands: int, band_rows: int) -> DataFrame:
    """Per row of (id, text): ``content`` (hash of the word sequence, null without words) and ``bands``."""
    kind = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                elements, owner = word_shingles(words, counts, shingle)
                elements, owner, uses = counted(elements, owner)
                signature = dart_signatures(elements, owner, len(counts), bands * band_rows, uses.astype(np.float64))
                keys = sequence_hashes(signature.reshape(-1), np.full(len(counts) * bands, band_rows))
                keys = mix(keys + np.tile(np.arange(bands, dtype=np.uint64), len(counts)))
                content = sequence_hashes(words, counts)
                yield pa.RecordBatch.from_arrays([
                    rows.column("id"), pa.array(content.view(np.int64), mask=counts == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * bands, pa.int32()),
                                             pa.array(keys.view(np.int64)))], ["id", "content", "bands"])

    return docs.mapInArrow(sign, f"id {kind}, content long, bands array<long>")


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of (id, text) the shingle hashes, those of a repeated shingle told apart by number.

    The Jaccard similarity of two such sets is that of the shingles weighted by their counts.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                elements, owner, uses = counted(*word_shingles(words, counts, shingle))
                number = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
                elements, owner = mix(np.repeat(elements, uses) + number.astype(np.uint64) * _STEP), np.repeat(owner, uses)
                ends = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(elements.view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), sets], ["id", "shingles"])

    return docs.mapInArrow(collect, f"id {kind}, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def _pairs_across(sets: DataFrame, apart: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts (``node``, ``class``) of different classes that can be similar enough.

    With the shingles of each text sorted from rare to frequent, the first one that two similar texts share
    stands near the start of both, in the shorter text nearer still. Only those starts are joined.
    """
    parts = apart.join(sets, apart["node"] == sets["id"]).select(
        "node", "class", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    uses = parts.groupBy("shingle", "class").count().groupBy("shingle").agg(
        F.sum("count").alias("uses"), F.count("*").alias("classes"), F.max(F.struct("count", "class")).alias("top"))
    order = Window.partitionBy("node").orderBy("uses", "shingle")
    slack = 1e-6
    starts = parts.join(uses, "shingle").withColumn("place", F.row_number().over(order) - 1).filter(
        (F.col("place") <= (1 - similarity) * F.col("n") + slack) & (F.col("classes") > 1))
    starts = stored(starts.select("node", "class", "n", "shingle", "place", (F.col("class") == F.col("top.class")).alias(
        "main")), "rare-shingles")
    x = starts.filter(F.col("place") <= (1 - similarity) / (1 + similarity) * F.col("n") + slack).alias("x")
    y = starts.alias("y")
    shared = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))
    fits = F.expr("x.shingle = y.shingle and x.class <> y.class and x.n <= y.n") & (
        shared >= similarity / (1 + similarity) * F.expr("x.n + y.n") - slack)
    # Members of a shingle's largest class are never joined with each other.
    found = x.join(y.filter("not main"), fits).select("x.node", F.col("y.node").alias("other")).unionByName(
        x.filter("not main").join(y.filter("main"), fits).select("x.node", F.col("y.node").alias("other")))
    return found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                    shingle: int = 5, bands: int = 24, band_rows: int = 6, pivots: int = 8) -> DataFrame:
    """(``id``, ``class_id``) for each row; near duplicates share a class, named by its least id.

    Two texts are linked when the Jaccard similarity of their runs of ``shingle`` consecutive words, each
    weighted by how often the text holds it, is at least ``similarity``; classes are the connected components. A text shorter than a shingle is one
    shingle. Null texts and texts without words are alone in their class. Rows that repeat an id get one
    row each. An empty table gives an empty result.

    Texts with equal words are merged before anything is compared. In each band, every text is compared
    with the ``pivots`` first members of its bucket in one global order: all pairs in small buckets,
    and a number of pairs in proportion to its members in a large one. Where that leaves a large bucket in
    several classes, its texts are also compared with all others that share rare shingles, so no pair
    within a bucket is missed. With 24 bands of 6 coordinates, 99.9 % of pairs at similarity 0.8 share a
    bucket. Every link is verified on the texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(text_signatures(rows, shingle, bands, band_rows), "signatures")
    contents = stored(signed.filter("content is not null").groupBy("content").agg(
        F.min("id").alias("node"), F.first("bands").alias("bands")), "contents")
    members = contents.select("node", F.explode("bands").alias("bucket"))
    in_bucket = Window.partitionBy("bucket")
    first = members.withColumn("place", F.row_number().over(in_bucket.orderBy(F.xxhash64("node"), "node"))).filter(
        F.col("place") <= pivots).withColumn("held", F.count("*").over(in_bucket)).filter("held > 1")
    first = stored(first.select("bucket", F.col("node").alias("pivot"), "place"), "pivots")
    pairs = stored(members.join(first, "bucket").filter("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct(), "pairs")

    compared = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = stored(shingle_sets(rows.join(compared, "id", "left_semi"), shingle).dropDuplicates(["id"]), "shingles")
    links = stored(_similar(pairs, sets, similarity), "similar")
    classes = connected_components(links)

    placed = contents.join(classes, "node", "left").select(
        "node", F.coalesce("component", "node").alias("class"), F.explode("bands").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("held"), F.min("class").alias("least"), F.max("class").alias(
        "greatest")).filter((F.col("held") > pivots) & (F.col("least") < F.col("greatest"))).select("bucket")
    apart = stored(placed.join(crowded, "bucket", "left_semi").select("node", "class").distinct(), "apart")
    if not apart.isEmpty():
        across = stored(_pairs_across(sets, apart, similarity), "pairs-across")
        classes = connected_components(links.unionByName(_similar(across, sets, similarity)))

    named = stored(contents.select("content", "node").join(classes, "node", "left").select(
        "content", F.coalesce("component", "node").alias("class_id")), "classes")
    return signed.select("id", "content").join(named, "content", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per class of near duplicates, that with the least id, with all its columns."""
    rows = numbered(docs)
    classes = near_duplicates(rows.select("row", F.col("doc")[text_col].alias("text")), "row", "text")
    members = stored(classes.withColumnRenamed("id", "row").join(
        rows.select("row", F.col("doc")[id_col].alias("id")), "row"), "class-members")
    # A null id comes last.
    named = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("named")
    shared = members.groupBy("class_id").agg(named, F.count("*").alias("held")).filter("held > 1")
    dropped = members.join(shared, "class_id").filter("row <> named.row").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
