"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hashes. A row belongs to the next point clockwise; when that
point's shard is full, the row continues clockwise to the first shard with room. Shards hold equal
counts, at most one row apart, and one more shard moves few rows besides those it takes.

Which rows overflow is decided by counts alone. The ring has a fixed number of cells; rows are counted
per cell, the counts are walked once around the ring, and the result says which ranks of a cell's rows
go to which shard. What passes through the driver is bounded by the number of cells.
"""

from __future__ import annotations

import bisect
import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

RING_BITS = 16


def ring(shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(shard: int, point: int) -> int:
        digest = hashlib.sha256(f"{shard}:{point}".encode()).digest()
        return int.from_bytes(digest[:4], "big") >> (32 - RING_BITS)

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points_per_shard))


def spread(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple]:
    """Walk the ring: (cell, first rank, end rank, shard, first slot) for each run of rows.

    First every shard takes what fits from its own cells; what is left then continues clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, runs, left = [0] * shards, [], []

    def take(cell: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard] - filled[shard])
        if n:
            runs.append((cell, first, first + n, shard, filled[shard]))
            filled[shard] += n
        return first + n

    for cell in sorted(counts):
        node = bisect.bisect_left(nodes, (cell, -1)) % len(nodes)
        first = take(cell, 0, counts[cell], nodes[node][1])
        if first < counts[cell]:
            left.append((cell, node, first))
    for cell, node, first in left:
        while first < counts[cell]:
            node = (node + 1) % len(nodes)
            first = take(cell, first, counts[cell], nodes[node][1])
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int = 16, points_per_shard: int = 128) -> DataFrame:
    """``rows`` with ``shard`` (int from 0) and ``slot`` (long, gapless from 0 within the shard).

    ``key`` names the column whose hash places a row. A null key has a place like any other; rows that
    repeat a key are counted one by one, so the balance holds for any input. An empty table stays
    empty. Input columns named shard or slot are replaced; all others are kept.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")))
    placed = rows.drop("shard", "slot").withColumns({
        "_hash": key_hash, "_cell": F.shiftrightunsigned(key_hash, 64 - RING_BITS).cast("int")})
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    runs = pd.DataFrame(spread(counts, ring(shards, points_per_shard), shards),
                        columns=["_cell", "_first", "_end", "shard", "_slot"])
    runs = spark.createDataFrame(runs, "_cell int, _first long, _end long, shard int, _slot long")
    in_cell = Window.partitionBy("_cell").orderBy("_hash", key)
    ranked = placed.withColumn("_rank", F.row_number().over(in_cell) - F.lit(1))
    # At most one run per cell and one more per ring point: small enough to broadcast at any input size.
    here = (ranked["_cell"] == runs["_cell"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(F.broadcast(runs), here).withColumn(
        "slot", F.col("_slot") + F.col("_rank") - F.col("_first")).select(
        *[ranked[c] for c in placed.columns if c not in ("_hash", "_cell")], "shard", "slot")
