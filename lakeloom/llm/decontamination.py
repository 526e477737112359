"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words, and a document is contaminated where it
contains a whole window. To contain a window it must contain each of its shingles, so it suffices to
look for one: the window's rarest shingle over all documents. Where it occurs, the shingle's place in the window
says where the window would lie; if that fits in the document, all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import numbered, stored
from lakeloom.llm.words import hash_words, row_slices, shingle_hashes

#: Bits of the filter that documents are scanned with: 2 MB, whatever the benchmark's size. A fuller
#: filter lets more shingles pass to the join, which is exact.
FILTER_BITS = 24


def benchmark_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Distinct windows of (id, text): item, ``words`` and ``shingles`` hashes, and the shingles' ``size``."""
    kind = items.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text", 1 << 18):
                words, counts = hash_words(rows.column("text"))
                ends, ids = np.cumsum(counts), rows.column("id").to_pylist()
                found = {"item": [], "words": [], "shingles": [], "size": []}
                for item, end, n in zip(ids, ends, counts):
                    size, length = min(shingle, int(n)), min(window, int(n))
                    if n:
                        own = words[end - n:end]
                        marks = shingle_hashes(own, np.array([n]), size)[0].view(np.int64)
                        own = own.view(np.int64)
                        for at in range(n - length + 1):
                            found["item"].append(item)
                            found["words"].append(own[at:at + length])
                            found["shingles"].append(marks[at:at + length - size + 1])
                            found["size"].append(size)
                yield pa.RecordBatch.from_pydict(found, pa.schema([
                    ("item", rows.schema.field("id").type), ("words", pa.list_(pa.int64())),
                    ("shingles", pa.list_(pa.int64())), ("size", pa.int32())]))

    return items.mapInArrow(cut, f"item {kind}, words array<long>, shingles array<long>, size int").distinct()


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit set with the bit of every value of the column ``mark`` set."""
    at = F.col("mark").bitwiseAND((1 << FILTER_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(mark & 63 as int))")
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    # At most 2**18 rows reach the driver.
    parts = hashes.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits[parts["at"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def passes(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = marks & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def shingle_counts(texts: DataFrame, sizes: list[int], bits: np.ndarray) -> DataFrame:
    """How often each shingle that passes the filter occurs in all texts: ``mark``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                found = []
                for size in sizes:
                    marks, valid = shingle_hashes(words, counts, size)
                    found.append(marks[valid & passes(marks, bits)])
                marks, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(n)], ["mark", "n"])

    return texts.mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))


def scan_documents(docs: DataFrame, sizes: list[int], bits: np.ndarray, reach: tuple[int, int]) -> DataFrame:
    """Per row of (id, text): ``n_words`` and ``places`` where a shingle passes the filter.

    A place has the shingle's ``mark``, its position ``at`` and the words ``around`` it, from
    ``reach[0]`` before to ``reach[1]`` after, with zeros beyond the text's ends.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.arange(-reach[0], reach[1] + 1)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                found = []
                for size in sizes:
                    marks, valid = shingle_hashes(words, counts, size)
                    at = np.flatnonzero(valid & passes(marks, bits))
                    found.append((marks[at], at))
                marks, at = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                marks, at = marks[order], at[order]
                ends = np.cumsum(counts)
                owner = np.searchsorted(ends, at, side="right")
                first = (ends - counts)[owner]
                near = at[:, None] + span
                inside = (near >= first[:, None]) & (near < ends[owner][:, None])
                around = np.where(inside, words[np.clip(near, 0, max(len(words) - 1, 0))], 0) if len(at) else near
                places = pa.StructArray.from_arrays([
                    pa.array(marks.view(np.int64)), pa.array(at - first),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(span)),
                                             pa.array(around.reshape(-1).astype(np.uint64).view(np.int64)))],
                    ["mark", "at", "around"])
                cuts = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(counts), pa.ListArray.from_arrays(pa.array(cuts), places)],
                    ["id", "n_words", "places"])

    return docs.mapInArrow(
        scan, f"id {kind}, n_words long, places array<struct<mark: long, at: long, around: array<long>>>")


def covered(spans: Column) -> Column:
    """Number of positions inside any of the [begin, end) spans."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(spans), start, lambda done, span: F.struct(
        F.greatest(done["until"], span["end"]).alias("until"),
        (done["total"] + F.greatest(span["end"] - F.greatest(done["until"], span["begin"]), F.lit(0))).alias("total")),
        lambda done: done["total"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       shingle: int = 5, least_share: float = 0.05) -> DataFrame:
    """For each row of ``docs``: ``id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A window is ``window`` consecutive words of an item; a shorter item is one window. ``n_hit`` counts
    the words that lie in an occurrence of any window, ``items`` lists the items found. A document is
    contaminated when at least ``least_share`` of its words are hit. Null texts have no words and items without words no windows;
    repeated items count once, an item without an id hits but is not listed. Rows that repeat an id are
    judged one by one. An empty benchmark hits nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    windows = stored(benchmark_windows(items, window, shingle), "benchmark-windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()] or [shingle]

    marks = windows.select(F.explode("shingles").alias("mark"))
    counts = shingle_counts(rows.select("text"), sizes, hash_filter(marks))
    # Only windows whose shingles all occur can occur; each is looked for by its rarest one.
    placed = windows.select("item", "words", F.size("shingles").alias("needed"),
                            F.posexplode("shingles").alias("before", "mark"))
    rarest = placed.join(counts, "mark").groupBy("item", "words", "needed").agg(
        F.count("*").alias("present"), F.min(F.struct("n", "mark", "before")).alias("rare")).filter(
        "present = needed").select("item", "words", "rare.mark", "rare.before")
    rarest = stored(rarest, "window-prefixes")

    reach = (window - 1, window - 1)
    scanned = scan_documents(rows, sizes, hash_filter(rarest.select("mark")), reach)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned-documents")
    found = scanned.filter(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("place"))
    found = found.select("row", "n_words", "place.*").join(rarest, "mark")
    begin, length = F.col("at") - F.col("before"), F.size("words")
    found = found.filter((begin >= 0) & (begin + length <= F.col("n_words"))).filter(
        F.slice("around", reach[0] + 1 - F.col("before"), length) == F.col("words"))
    hits = found.groupBy("row").agg(
        F.collect_set(F.struct(begin.alias("begin"), (begin + length).alias("end"))).alias("spans"),
        F.collect_set("item").alias("items"))
    none = F.array().cast(f"array<{items.schema['id'].dataType.simpleString()}>")
    result = scanned.select("row", "id", "n_words").join(hits, "row", "left").select(
        "id", "n_words", F.coalesce(covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"))
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * least_share))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    Every row is judged by its own text, also where ids repeat or are null.
    """
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.text").alias("text"))
    bad = find_contamination(texts, benchmark, id_col="row").filter("contaminated").select(F.col("id").alias("row"))
    return rows.join(bad, "row", "left_anti").select("doc.*")
