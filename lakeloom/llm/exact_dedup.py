"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Texts are equal when they are identical after deleting every ASCII white-space character. Most texts
are already told apart by their length and a hash of their first characters; only the rest have their
full content hashed and compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import numbered, stored

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text compared: ASCII white space deleted, null as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, carried: Sequence[str] = ()) -> DataFrame:
    """For each row: ``id``, ``keep_id``, ``group_size``, ``kept`` and the ``carried`` columns of ``docs``.

    Of equal texts the one with the most characters before normalization stays, then the smallest id,
    a null id last. Null, empty and blank texts are equal to each other. Rows that repeat an id are counted
    one by one, and exactly one row of a group is kept. An empty table gives an empty result.

    Only ids, lengths and hashes are grouped, with partial sums before each shuffle, so a text with
    very many copies is no burden. Full texts move only where the surviving groups are too many
    for Spark to broadcast.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carried)
    normal = without_white_space(F.col("text"))
    rows = rows.select("id", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"), normal.alias("normal"), *carried)
    keyed = rows.withColumns({"length": F.octet_length("normal"),
                              "prefix": F.xxhash64(F.substring("normal", 1, prefix_chars))})
    light = stored(keyed.select("id", "chars", "length", "prefix", *carried), "text-keys")
    lengths = light.groupBy("length").count().filter("count > 1").select("length")
    shared = stored(light.join(lengths, "length", "left_semi").groupBy("length", "prefix").count()
                    .filter("count > 1").select("length", "prefix"), "shared-prefixes")

    # Small integers only from here on: the content is read, hashed and dropped in one step.
    hashed = stored(keyed.join(shared, ["length", "prefix"], "left_semi")
                    .select("id", "chars", F.sha2("normal", 256).alias("content"), F.monotonically_increasing_id().alias("place"),
                            *carried), "shared-contents")
    best = F.max(F.struct("chars", (-F.col("id")).alias("first"), "place")).alias("best")
    groups = stored(hashed.groupBy("content").agg(F.count("*").alias("group_size"), best), "copy-groups")
    compared = hashed.join(groups, "content").select(
        "id", (-F.col("best.first")).alias("keep_id"), "group_size", (F.col("place") == F.col("best.place")).alias("kept"), *carried)
    alone = light.join(shared, ["length", "prefix"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *carried)
    return alone.unionByName(compared)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    dropped = exact_duplicates(texts, "id", "text", carried=["row"]).filter(~F.col("kept")).select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
