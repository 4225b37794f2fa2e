"""Exact duplicates: documents whose texts are the same apart from the length of white space.

Texts are grouped by a 128-bit hash. Two different texts could share one, so the bytes of each
group are compared as well: the least and the greatest text of a group are equal only if all are.
Both are found before the shuffle, so a group of any size sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import SPACE_RUN, stored


def normalized(text: Column) -> Column:
    """The text with each run of white space as one blank; NULL is an empty text."""
    return F.coalesce(F.regexp_replace(text, SPACE_RUN, " "), F.lit(""))


def _hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = _hash128) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs``.

    Of equal texts the row with the smallest id stays (``keep_id``); ids that are NULL come last. Of
    repeated rows with that id one stays. ``text_sha256`` is taken over the normalized text.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("content"))
    hashed = texts.select("doc_id", "content", content_hash(F.col("content")).alias("key"))
    row = F.monotonically_increasing_id().alias("row")
    rows = stored(
        hashed.select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row).alias("id"), "key",
                      F.sha2("content", 256).alias("text_sha256")),
        "content-hashes",
    )
    collisions = stored(
        hashed.groupBy("key").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
        .where("least <> greatest").select("key"),
        "hash-collisions",
    )
    if not collisions.isEmpty():
        # The text itself, marked so that it equals no hash, tells the texts of these groups apart.
        told_apart = hashed.join(collisions, "key", "left_semi").select(
            F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row).alias("id"),
            F.encode(F.concat(F.lit("text:" + " " * 16), "content"), "UTF-8").alias("key"),
            F.sha2("content", 256).alias("text_sha256"),
        )
        rows = stored(rows.join(collisions, "key", "left_anti").unionByName(told_apart), "content-keys")
    groups = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    return rows.join(groups, "key", "left").select(
        F.col("id.doc_id").alias("doc_id"),
        F.coalesce("first", "id")["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("id") == F.col("first"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
