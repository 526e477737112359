"""Tables that grow load by load.

A load writes only the rows it adds or changes, into a folder of its own, and counts as a whole once that
folder holds its marker; a load that stops before leaves nothing that a reader sees. Where a table has
keys, each load also names the keys whose earlier rows it replaces, and readers leave those rows out.
Folding writes what readers see as one load.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import null_safe_equal
from lakeloom.sources.lake import _fs

MARKER = "_COMMITTED"
_LOAD, _NEWEST, _KEYS = "_load", "_newest", ".keys"


class Load:
    """One load while it is written."""

    def __init__(self, tables: LoadedTables, number: int, folder: str):
        self._tables, self._number, self.folder = tables, number, folder

    def write(self, name: str, rows: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        """Write a table's rows and return them as written.

        In a table with keys they take the place of all earlier rows with a key in ``replaced``, by default
        with the same key as one of ``rows``. A NULL key is a key like any other.
        """
        spark, path, keys = rows.sparkSession, f"{self.folder}/{name}", self._tables.keys[name]
        rows.withColumn(_LOAD, F.lit(self._number)).write.parquet(path)
        written = spark.read.parquet(path).drop(_LOAD)
        if keys and self._number > 1:
            named = (written if replaced is None else replaced).select(*keys).distinct()
            named.withColumn(_LOAD, F.lit(self._number)).write.parquet(path + _KEYS)
        return written


class LoadedTables:
    """Tables under one folder that are loaded together; ``keys`` maps each name to its key columns.

    A table without keys only ever gains rows. One writer at a time may load or fold.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Mapping[str, Sequence[str]]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self._written_here: set[str] = set()

    def loads(self) -> list[str]:
        """The names of finished loads, oldest first, from the last fold on."""
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        to_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        done = sorted(status.getPath().getName() for status in fs.listStatus(root)
                      if status.isDirectory() and fs.exists(to_path(status.getPath(), MARKER)))
        folds = [i for i, name in enumerate(done) if ".fold-" in name]
        return done[folds[-1]:] if folds else done

    def _scan(self, loads: Sequence[str], part: str) -> DataFrame | None:
        paths = [f"{self.path}/{load}/{part}" for load in loads]
        paths = [path for path in paths if _fs(self.spark, path)[0].exists(_fs(self.spark, path)[1])]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, name: str) -> DataFrame | None:
        """The table as of the last finished load, or None before the first one that has it."""
        loads, keys = self.loads(), self.keys[name]
        rows = self._scan(loads, name)
        later = self._scan(loads[1:], name + _KEYS) if keys else None
        if later is not None:
            # Only keys of later loads, so this side stays small between folds and is then broadcast.
            newest = later.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.max(_LOAD).alias(_NEWEST))
            same = null_safe_equal([F.col(k) for k in keys], [F.col(f"_k_{k}") for k in keys])
            rows = rows.join(newest, same & (F.col(_LOAD) < F.col(_NEWEST)), "left_anti")
        return None if rows is None else rows.drop(_LOAD)

    def appended(self, name: str) -> DataFrame | None:
        """All rows ever loaded since the last fold, also replaced ones: enough for a high-water mark."""
        rows = self._scan(self.loads(), name)
        return None if rows is None else rows.drop(_LOAD)

    @contextlib.contextmanager
    def load(self, fold: bool = False) -> Iterator[Load]:
        """Write the next load; it counts only if the block ends without an error."""
        loads = self.loads()
        last = int(loads[-1][5:15]) if loads else 0
        number = last if fold else last + 1
        folder = f"{self.path}/load={number:010d}{'.fold' if fold else ''}-{uuid.uuid4().hex[:8]}"
        self._written_here.add(folder)
        yield Load(self, number, folder)
        fs, marker = _fs(self.spark, f"{folder}/{MARKER}")
        fs.create(marker, False).close()

    def fold(self, combine: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Make one load of all finished ones, without changing what readers see.

        ``combine`` may shrink a table's rows, for example by adding up partial sums. The folded loads stay
        until ``remove_folded``, for readers that started before.
        """
        if len(self.loads()) < 2:
            return
        tables = {name: self.read(name) for name in self.keys}
        with self.load(fold=True) as load:
            for name, rows in tables.items():
                if rows is not None:
                    rows = (combine or {}).get(name, lambda same: same)(rows)
                    rows.withColumn(_LOAD, F.lit(load._number)).write.parquet(f"{load.folder}/{name}")

    def remove_folded(self) -> list[str]:
        """Delete loads that readers no longer take, as far as this object wrote them; returns all others.

        Loads of earlier runs are left for whoever looks after the folder to delete.
        """
        fs, root = _fs(self.spark, self.path)
        current = self.loads()
        old = [status.getPath() for status in fs.listStatus(root) if current and status.getPath().getName() < current[0]]
        left = []
        for path in old:
            if f"{self.path}/{path.getName()}" in self._written_here:
                fs.delete(path, True)
            else:
                left.append(path.toString())
        return left


def append_rows(df: DataFrame, tables: LoadedTables, name: str) -> None:
    """Append rows to a table as one load: no key, no deduplication, all of them or none."""
    with tables.load() as load:
        load.write(name, df)


def delete_insert(batch: DataFrame, tables: LoadedTables, name: str) -> None:
    """Remove stored rows whose key occurs in the batch, then add the whole batch, as one load.

    The load holds the batch and its keys; no stored row is read or written. Copies inside the batch
    survive, and a NULL key never matches, as in ``DELETE ... WHERE key IN (...)``.
    """
    with tables.load() as load:
        load.write(name, batch, replaced=batch.dropna(subset=list(tables.keys[name])))
