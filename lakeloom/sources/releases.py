"""Releases: which versions of a warehouse's tables belong together.

A run publishes each table as an immutable version and then one manifest that names all of them. Readers go
through the newest manifest, so they move to every table of a run at once, and a run that stops before its
manifest changes nothing for them. Taking a release back marks its manifest; the one before is current again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.lake import _fs

WITHDRAWN = ".withdrawn"


class Releases:
    """The releases of one warehouse folder, in the order of their names."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path.rstrip('/')}/_releases"

    def _files(self) -> list[str]:
        fs, root = _fs(self.spark, self.path)
        return sorted(status.getPath().getName() for status in fs.listStatus(root)) if fs.exists(root) else []

    def names(self) -> list[str]:
        """Releases that were not taken back, oldest first."""
        files = self._files()
        return [name[:-5] for name in files if name.endswith(".json") and name[:-5] + WITHDRAWN not in files]

    def current(self) -> str | None:
        return next(reversed(self.names()), None)

    def publish(self, name: str, versions: dict[str, str]) -> None:
        """Make ``versions`` (table to version folder) the release ``name``; a finished release never changes."""
        if f"{name}.json" not in self._files():
            self._write(f"{name}.json", json.dumps(versions))

    def take_back(self, name: str) -> None:
        self._write(name + WITHDRAWN, "")

    def _write(self, file: str, text: str) -> None:
        # Readers list finished names only: the file gets its name once it is whole.
        fs, draft = _fs(self.spark, f"{self.path}/_{file}")
        out = fs.create(draft, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        fs.rename(draft, _fs(self.spark, f"{self.path}/{file}")[1])

    def versions(self, name: str) -> dict[str, str]:
        """The version folder of each table in a release."""
        fs, file = _fs(self.spark, f"{self.path}/{name}.json")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str, name: str | None = None) -> DataFrame:
        """A table of a release, by default the current one."""
        name = name or self.current()
        if name is None:
            raise FileNotFoundError(f"no release under {self.path}")
        return self.spark.read.parquet(self.versions(name)[table])

    def unread_versions(self, keep: int) -> list[str]:
        """Version folders that only releases before the last ``keep`` name, to be deleted by their owner."""
        names = self.names()
        kept = {folder for name in names[-max(keep, 1):] for folder in self.versions(name).values()}
        old = {folder for file in self._files() if file.endswith(".json") for folder in self.versions(file[:-5]).values()}
        return sorted(old - kept)
