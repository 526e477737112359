"""Pack documents into fixed training sequences by concatenating and cutting.

All documents are joined into one stream of token ids, each followed by an end token, and the stream is
cut every ``length`` tokens, so only the very last sequence is padded. The stream never exists in one
place: the first pass tokenizes and adds up tokens per partition, prefix sums of those totals give each
partition its offset in the stream, and the second pass cuts each document where a window ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.bpe import byte_bpe
from lakeloom.llm.storage import stored
from lakeloom.llm.words import row_slices


def tokenize(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int) -> DataFrame:
    """Per row: id, ``ids`` (little-endian unsigned 32-bit), their number, partition and tokens before it there."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, size long, part int, before long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = byte_bpe(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in row_slices(batch, "text"):
                ids = [encoding.encode_text(text or "").astype("<u4", copy=False).tobytes() + end
                       for text in rows.column("text").to_pylist()]
                sizes = [len(x) // 4 for x in ids]
                sums = list(accumulate(sizes, initial=before))
                before = sums.pop()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array([part] * len(ids), pa.int32()),
                     pa.array(sums, pa.int64())], ["id", "ids", "size", "part", "before"])

    return rows.mapInArrow(encode, schema)


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document within a sequence.

    Columns: ``id``, ``start`` (the document's ids before the piece), ``ids`` (the piece, little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (of the piece in its sequence).
    Every id lies in exactly one piece. Null and empty texts consist of the end token alone; rows that
    repeat an id or a text are packed one by one; an empty table gives no pieces. ``vocabulary`` is the
    path of a ``.tiktoken`` rank file that every executor can read.
    """
    # The tokens are stored once: a retried task must not shift the offsets of the others.
    tokens = stored(tokenize(docs, id_col, text_col, vocabulary, end_id), "document-tokens")
    totals = sorted(tuple(r) for r in tokens.groupBy("part").agg(F.sum("size")).collect())
    starts = accumulate((n for _, n in totals), initial=0)
    offsets = docs.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(totals, starts)], "part int, partition_start long")
    # One row per input partition, which is a bounded table.
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "id", "ids", F.col("size").alias("doc_tokens"), (F.col("partition_start") + F.col("before")).alias("first"))
    last = F.col("first") + F.col("doc_tokens") - 1
    windows = F.sequence(F.floor(F.col("first") / length), F.floor(last / length))
    pieces = placed.select("*", F.explode(windows).alias("sequence_id"))
    begin = F.greatest("first", F.col("sequence_id") * length)
    end = F.least(last + 1, (F.col("sequence_id") + 1) * length)
    start = begin - F.col("first")
    return pieces.select(
        "id", start.alias("start"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))
