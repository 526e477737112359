"""A key table that grows load by load.

New keys are appended as one load, which counts as a whole, before any lookup reads them. Only one
writer may issue keys into a table at a time; ``KeyStore.lock`` takes an exclusive marker file
that a second writer cannot create, naming its owner so that the same writer can resume.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.lake import _fs
from lakeloom.sources.landing import KEY_TABLE_SCHEMA, read_key_table
from lakeloom.sources.loads import LoadedTables, append_rows


class KeyStore:
    """Append-only key table at ``path``.

    ``base`` names read-only keys that earlier loads left elsewhere; they are part of the table
    without being copied, and new keys are appended under ``path`` only.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.tables = LoadedTables(spark, self.path, {"keys": []})

    def read(self) -> DataFrame:
        appended = self.tables.read("keys")
        parts = ([read_key_table(self.spark, self.base)] if self.base else []) + ([] if appended is None else [appended])
        if not parts:
            return self.spark.createDataFrame([], KEY_TABLE_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def seed(self, keys: DataFrame) -> None:
        """Start the table from keys that earlier loads left behind (once)."""
        if not self.tables.loads():
            self.append(keys)

    def append(self, rows: DataFrame) -> None:
        append_rows(rows.select(*KEY_TABLE_SCHEMA.fieldNames()), self.tables, "keys")

    @contextlib.contextmanager
    def lock(self, owner: str | None = None):
        """Exclusive writer lock: fails if another writer holds the table.

        The lock file records its ``owner``. A writer restarted after a stop may pass the same
        owner (e.g. its run id) to take over the lock it left behind; anyone else is refused.
        """
        owner = owner or uuid.uuid4().hex
        fs, hpath = _fs(self.spark, f"{self.path}.lock")
        if not self._create(fs, hpath, owner) and self._holder(fs, hpath) != owner:
            raise RuntimeError(f"key table {self.path} is locked by another writer")
        try:
            yield self
        finally:
            fs.delete(hpath, False)

    @staticmethod
    def _create(fs, hpath, owner: str) -> bool:
        if fs.exists(hpath):
            return False
        try:
            out = fs.create(hpath, False)
        except Exception:
            return False
        out.write(bytearray(owner.encode("utf-8")))
        out.close()
        return True

    def _holder(self, fs, hpath) -> str:
        stream = fs.open(hpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
