"""Event-log operators: check results out of ``flow_progress`` events, rolled up per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.labels import layer_label, short_check_name, utc_date

FLOW_PROGRESS = "flow_progress"

# Path of the check results inside an event's ``details`` JSON, and their type. Counters are
# read as 64-bit integers so that values above 2^31 survive.
EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"
EXPECTATIONS_TYPE = (
    "array<struct<name: string, dataset: string, passed_records: bigint, failed_records: bigint>>"
)

REPORT_COLUMNS = [
    "dataset", "layer", "expectation", "expectation_short", "execution_date", "status",
    "passing_records", "failing_records",
]


def filter_event_type(events: DataFrame, event_type: str = FLOW_PROGRESS) -> DataFrame:
    """Events of one type, compared exactly; the filter reaches the Parquet scan."""
    return events.where(F.col("event_type") == F.lit(event_type))


def explode_expectations(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per reported check: ``event_id, position, execution_date, name, dataset,
    passed_records, failed_records``.

    ``details`` must be one complete JSON document: NULL or malformed text gives nothing, even
    when the array could be read before the error. A missing path or an empty array gives
    nothing either. ``execution_date`` is the UTC day of the event's ``timestamp``. Columns named
    in ``keep`` are carried along after ``event_id``.
    """
    keep = list(keep)
    # The parser stops at the end of the first document. Text after it breaks at least one of these.
    listed, named = F.concat(F.lit("["), "details", F.lit("]")), F.concat(F.lit('{"d":'), "details", F.lit("}"))
    is_complete = F.try_parse_json(listed).isNotNull() & F.try_parse_json(named).isNotNull()
    parsed = events.select(
        "event_id", *keep,
        utc_date("timestamp").alias("execution_date"),
        F.try_variant_get(F.try_parse_json(F.when(is_complete, F.col("details"))), EXPECTATIONS_PATH, EXPECTATIONS_TYPE).alias("items"),
    )
    return parsed.select(
        "event_id", *keep, F.posexplode("items").alias("position", "item"), "execution_date"
    ).select(
        "event_id", *keep,
        F.col("position").cast("int").alias("position"),
        "execution_date",
        F.col("item.name").alias("name"),
        F.col("item.dataset").alias("dataset"),
        F.col("item.passed_records").alias("passed_records"),
        F.col("item.failed_records").alias("failed_records"),
    )


def label_expectations(items: DataFrame, name: str = "name") -> DataFrame:
    """Add ``layer`` and ``expectation_short`` derived from a check's name."""
    return items.withColumn("layer", layer_label(name)).withColumn(
        "expectation_short", short_check_name(name)
    )


def rollup_quality(items: DataFrame) -> DataFrame:
    """Sum check results per dataset, check name and day (NULL datasets form a group).

    ``status`` is ``passed`` only when the failed sum is 0, so a NULL sum counts as failed. Two
    events on one day both count. The aggregation is partial per task before the shuffle.
    """
    rolled = items.groupBy("dataset", F.col("name").alias("expectation"), "execution_date").agg(
        F.sum("passed_records").alias("passing_records"),
        F.sum("failed_records").alias("failing_records"),
    )
    status = F.when(F.col("failing_records") == 0, F.lit("passed")).otherwise(F.lit("failed"))
    return rolled.select(
        "dataset", "expectation", "execution_date", status.alias("status"),
        F.col("passing_records").cast("bigint").alias("passing_records"),
        F.col("failing_records").cast("bigint").alias("failing_records"),
    )


def quality_report(events: DataFrame, event_type: str = FLOW_PROGRESS, ordered: bool = True) -> DataFrame:
    """The eight-column daily quality report over event-log rows, ordered by dataset (NULL first)."""
    rolled = rollup_quality(explode_expectations(filter_event_type(events, event_type)))
    report = label_expectations(rolled, "expectation").select(*REPORT_COLUMNS)
    return report.orderBy(F.col("dataset").asc_nulls_first()) if ordered else report
