"""Layer tables: named Parquet tables at a folder, tagged with their quality layer."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from strata.operators.expectations import Check, check_metrics

QUALITY = "quality"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    parts = name.split(".")
    for p in parts:
        if not _NAME.match(p):
            raise ValueError(f"not a plain table name: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def qualified_name(schema: str | None, table: str) -> str:
    return f"{schema}.{table}" if schema else table


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the target schema (database) at ``location`` when it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(schema)} LOCATION '{location}'")


def write_layer_table(df: DataFrame, table: str, path: str, quality: str,
                      checks: Sequence[Check] | None = None) -> dict | None:
    """Store ``df`` as table ``table`` at ``path``, replacing its rows, and tag it ``quality``.

    An overwrite recreates the table and clears its properties, so the tag is set again on
    every refresh. With ``checks`` the pass counts are observed while the rows are written (no
    second scan) and returned as a dict of metrics (see ``check_metrics``).
    """
    spark = df.sparkSession
    obs = None
    if checks:
        obs = Observation(f"checks_{uuid.uuid4().hex[:8]}")
        df = df.observe(obs, *check_metrics(checks))
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    spark.sql(f"ALTER TABLE {_ident(table)} SET TBLPROPERTIES ('{QUALITY}' = '{quality}')")
    return dict(obs.get) if obs is not None else None


def register_table(spark: SparkSession, table: str, path: str, quality: str | None = None,
                   file_format: str = "parquet") -> None:
    """Name existing files as a table without copying them."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(table)} USING {file_format} LOCATION '{path}'")
    if quality:
        spark.sql(f"ALTER TABLE {_ident(table)} SET TBLPROPERTIES ('{QUALITY}' = '{quality}')")


def read_layer_table(spark: SparkSession, table: str) -> DataFrame:
    """An upstream layer table, read in full by name."""
    return spark.table(table)


def table_quality(spark: SparkSession, table: str) -> str | None:
    for row in spark.sql(f"SHOW TBLPROPERTIES {_ident(table)}").collect():
        if row["key"] == QUALITY:
            return row["value"]
    return None


def register_staging_view(df: DataFrame, name: str, quality: str = "raw") -> DataFrame:
    """Name an intermediate result as a session-scoped temporary view; nothing is stored.

    Temporary views take no table properties, so the quality tag is kept in the session's
    configuration under ``strata.view.<name>.quality``.
    """
    df.createOrReplaceTempView(name)
    df.sparkSession.conf.set(f"strata.view.{name}.{QUALITY}", quality)
    return df


def view_quality(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(f"strata.view.{name}.{QUALITY}", None)
