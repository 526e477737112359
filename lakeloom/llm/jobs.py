"""Corpus jobs over a folder of tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.bpe_tree import decode_texts, encode_texts
from lakeloom.llm.chat import canonical_turns, format_chat, read_back, unescape
from lakeloom.llm.conversation_repair import repair_conversations
from lakeloom.llm.decontamination import find_contamination
from lakeloom.llm.exact_dedup import exact_duplicates, without_white_space
from lakeloom.llm.importance import rank_by_importance
from lakeloom.llm.language import identify_languages
from lakeloom.llm.near_dedup import near_duplicates
from lakeloom.llm.packing import pack
from lakeloom.llm.passage_dedup import drop_repeated_passages
from lakeloom.llm.quality import held_out, score_quality
from lakeloom.llm.sharding import assign_shards
from lakeloom.llm.surrogates import replace_personal_data


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, with a digest of every normalized text."""
    docs = table(spark, root, "documents").withColumn("text_sha256", F.sha2(without_white_space(F.col("text")), 256))
    return exact_duplicates(docs, carried=["text_sha256"]).withColumnRenamed("id", "doc_id").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's training shard and its place there; shards hold equal numbers of rows."""
    docs = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents cut into sequences of 1024 tokens: where each piece lies, with a checksum of its ids."""
    docs = table(spark, root, "documents")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates, named by its least document id."""
    classes = near_duplicates(table(spark, root, "documents"))
    return classes.withColumnRenamed("id", "doc_id")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and whether it is contaminated."""
    found = find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score; a fifth of the documents is never learned from."""
    docs = table(spark, root, "documents")
    aside = held_out(F.col("doc_id"), 5, 0)
    scores = score_quality(docs, table(spark, root, "labels").filter(~aside))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's main language and its share; a quarter of the documents is never learned from."""
    docs = table(spark, root, "documents")
    aside = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, docs.filter(~aside))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 4, 2).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score")


def format_conversations(records: DataFrame) -> DataFrame:
    """Format conversations of any known layout and digest what a reader gets back from the result."""
    formatted = format_chat(canonical_turns(records))
    turns = F.transform(read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select(
        F.col("id").alias("conv_id"), turns.alias("turns"), F.array_join(learned, "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")


def drop_documents_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds already."""
    return drop_repeated_passages(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def pseudonymize_documents(spark: SparkSession, root: str, key: str = "rotate this key for each release") -> DataFrame:
    """Every document's text with personal data replaced by consistent surrogates."""
    return replace_personal_data(table(spark, root, "documents"), key).withColumnRenamed("id", "doc_id")


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation's repair, with a digest of the repaired turns.

    ``conversations`` names all conversations (``conv_id``), also those of which ``turns`` has none left.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    repairs = repair_conversations(turns).select("id", *counts, "edits", F.array_join(lines, "\n").alias("repaired"))
    return conversations.select("conv_id").distinct().join(repairs, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("edits", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, root, "documents"), vocabulary)
    return decode_texts(encoded, vocabulary).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def draw_documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight and score against the benchmark's words; the drawn tenth has ranks."""
    return rank_by_importance(table(spark, root, "documents"), table(spark, root, "benchmark")).withColumnRenamed("id", "doc_id")
