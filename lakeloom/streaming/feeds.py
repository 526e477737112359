"""Streams of landed files and the stored tables that micro-batches load into.

A landed feed is read with ``readStream`` over its landing folder (``extract_date=...``
subfolders), with the declared schema. Progress lives in the query's checkpoint, so a stopped
query resumes with the next unprocessed file. A micro-batch is one load of the stored tables, and the
load also records the files it came from. A batch that runs again after a failure, or files that a new
checkpoint delivers again, therefore change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.landing import feed_schema, with_location
from lakeloom.sources.loads import Load, LoadedTables

# The file a streamed row was read from, as Spark names it.
FILE = "_landing_file"


def landing_stream(spark: SparkSession, landing: str, feed: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landing folder read as a stream of files with the declared schema.

    Rows without a ``location`` get their file's path from ``extract_date=`` on, as in a batch scan, and
    every row carries the whole path of its file.
    """
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_location(reader.parquet(landing), feed, F.col("_metadata.file_path").alias(FILE))


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        on_batch: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append") -> None:
    """Process every file available now, micro-batch by micro-batch, then stop.

    Runs again later pick up where the checkpoint left off.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    query.awaitTermination()


class StreamedTables(LoadedTables):
    """Tables that micro-batches of landed files are added to, each file once."""

    def __init__(self, spark: SparkSession, path: str, *names: str):
        super().__init__(spark, path, {**{name: [] for name in names}, "files": []})

    def add(self, batch: DataFrame, write: Callable[[Load, DataFrame], None]) -> None:
        """Write the batch's rows from files that no finished load holds, and those files, as one load."""
        done = self.read("files")
        fresh = batch if done is None else batch.join(done, FILE, "left_anti")
        with self.load() as load:
            write(load, fresh)
            load.write("files", fresh.select(FILE).distinct())
