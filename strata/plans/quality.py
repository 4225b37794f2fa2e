"""The monitor: event logs in, the published daily quality report out."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.expectations import check_counts, key_checks
from strata.operators.keys import annotate_key_count
from strata.operators.monitoring import (
    FLOW_PROGRESS,
    REPORT_COLUMNS,
    label_expectations,
    quality_report,
    rollup_quality,
)
from strata.sources.event_log import read_pipeline_logs
from strata.sources.tables import ensure_schema, qualified_name, read_layer_table, write_layer_table

REPORT_TABLE = "data_quality_log"


def publish_quality_report(spark: SparkSession, events: DataFrame, schema: str, root: str,
                           table: str = REPORT_TABLE, event_type: str = FLOW_PROGRESS) -> DataFrame:
    """Rebuild the report from ``events`` and store it as table ``table`` (tagged ``bronze``) at
    ``root/table``, sorted by dataset; returns the table as read back by name."""
    ensure_schema(spark, schema, f"{root}/_catalog/{schema}")
    name = qualified_name(schema, table)
    write_layer_table(quality_report(events, event_type, ordered=True), name, f"{root}/{table}", "bronze")
    return read_layer_table(spark, name)


def monitor(spark: SparkSession, log_root: str, pipeline_ids: Sequence[str], schema: str, root: str,
            table: str = REPORT_TABLE, event_type: str = FLOW_PROGRESS) -> DataFrame:
    """Read each listed pipeline's log under ``log_root`` and publish the report over them."""
    events = read_pipeline_logs(spark, log_root, pipeline_ids)
    return publish_quality_report(spark, events, schema, root, table, event_type)


def key_check_report(state: DataFrame, table: str, keys: Sequence[str], run_date: date) -> DataFrame:
    """The report rows of one table's bronze and silver key checks for one run date, computed
    straight from its current state (no stream, no storage): bronze counts keys on the state,
    silver counts them again after the technical columns are dropped."""
    bronze = annotate_key_count(state, keys)
    silver = annotate_key_count(bronze.drop(*[c for c in ("row_count", "file_name") if c in bronze.columns]), keys)
    counts = check_counts(bronze, f"bronze_{table}", key_checks("bronze", table, keys)).unionByName(
        check_counts(silver, f"silver_{table}", key_checks("silver", table, keys))
    )
    items = counts.select(
        "dataset", F.col("expectation").alias("name"), "passed_records", "failed_records",
        F.lit(run_date).cast("date").alias("execution_date"),
    )
    return label_expectations(rollup_quality(items), "expectation").select(*REPORT_COLUMNS)
