"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as written to Parquet, and returns those it
keeps with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.decontamination import drop_contaminated
from lakeloom.llm.exact_dedup import drop_exact_duplicates
from lakeloom.llm.near_dedup import keep_one_per_class
from lakeloom.llm.packing import pack
from lakeloom.llm.quality import keep_good
from lakeloom.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that a classifier trained on the labelled ones scores as poor."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_per_class(docs)


def contamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("decontamination", contamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
