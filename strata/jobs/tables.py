"""Reading the input tables of a job from a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import lineage_name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_names(files: DataFrame) -> DataFrame:
    """``file_id, file_name`` of every landing file, from its manifest path."""
    return files.select("file_id", lineage_name("path").alias("file_name"))


def with_file_name(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add the lineage ``file_name`` of each row's landing file (looked up by ``file_id``)."""
    names = file_names(files).alias("n")
    return rows.join(names, rows["file_id"] == F.col("n.file_id"), "left").select(
        *[rows[c] for c in rows.columns], F.col("n.file_name")
    )
