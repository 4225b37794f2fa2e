"""From raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes all documents that the one before it kept, and every stage but the last returns
them with the columns they came with. ``run`` writes each stage's result to the shared folder, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import encoding, lines, mixing, quality, simhash
from strata.llm.jobs import tokenizer_model
from strata.llm.rows import stored, unpacked


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from the labelled documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rules = quality.learn_rules(quality.labelled_sample(docs, labels))
    return unpacked(quality.judged(docs, rules).where("kept"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long lines that stay in another one."""
    return unpacked(lines.without_shared_lines(docs), F.col("kept_text"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id.

    Repeated rows share an id; one of them stays. Of documents without an id one of each
    component without any id stays.
    """
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix with weights 1, 2, 3, repeating by source, takes them."""
    return mixing.mixed(docs, mixing.cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encoding.encode_documents(docs, tokenizer_model())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages for ``documents``: ``doc_id, ids, n_tokens``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
