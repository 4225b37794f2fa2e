"""Text preparation jobs over a folder of Parquet tables.

``documents`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality``; ``conversations`` has
``conv_id, turn, role, text``. Jobs that tokenize take a SentencePiece model from the folder named by
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    chat,
    class_model,
    encoding,
    exact,
    infilling,
    licenses,
    lines,
    mixing,
    quality,
    secrets,
    simhash,
    token_counts,
)

TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_model(path: str | None = None) -> bytes:
    """A serialized tokenizer model. The driver reads it, so executors need no copy of the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_bytes()


def render_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training text for each logged conversation that doesn't just begin a longer one."""
    return chat.chat_texts(_table(spark, tables_dir, "conversations"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3, repeating by source, takes."""
    docs = _table(spark, tables_dir, "documents")
    drawn = mixing.draw(docs, mixing.cyclic_weights(docs))
    taken = F.col("size") * F.size("shards")
    return drawn.select(F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "shards")


def remove_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept and dropped per document when long lines stay in one document only."""
    kept = lines.without_shared_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens per document."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer_model())


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the equal one that stays."""
    return exact.exact_duplicates(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets: counts and places of fixed patterns, and all places."""
    docs = _table(spark, tables_dir, "documents")
    found = secrets.secrets(docs, secrets.train(secrets.labelled_strings(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.PATTERNS), F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
        secrets.written(F.col("found")).alias("spans"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict per document, by rules learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality.learn_rules(quality.labelled_sample(docs, _table(spark, tables_dir, "labels")))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judged(docs, rules).select("doc_id", *columns)


def encode_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids per document, and the text they decode to."""
    return encoding.round_trips(_table(spark, tables_dir, "documents"), tokenizer_model())


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component per document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def infill_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, and digests of the result and
    of the text restored from it."""
    found = infilling.infilled(_table(spark, tables_dir, "documents"))
    restored = infilling.restored(F.col("output"), F.col("form"))
    return found.select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a class model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return class_model.text_scores(_table(spark, tables_dir, "documents"), held_out)
