"""Monitoring jobs over the ``pipeline_events`` table: the event logs of every pipeline in one
table with a ``pipeline_id`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs.tables import read_table
from strata.operators.change_points import change_points
from strata.operators.monitoring import (
    explode_expectations,
    filter_event_type,
    label_expectations,
    quality_report,
    rollup_quality,
)
from strata.plans.quality import publish_quality_report
from strata.sources.event_log import events_of_pipelines
from strata.sources.workspace import new_run_folder, new_schema_name

# Pipelines whose logs the monitor reads by default.
MONITORED_PIPELINES = ("ingest_pairs", "ingest_accounts", "ingest_legacy")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pipeline_events")


def _check_items(spark: SparkSession, tables_dir: str, pipelines: Sequence[str]) -> DataFrame:
    logs = events_of_pipelines(_events(spark, tables_dir), pipelines)
    return explode_expectations(filter_event_type(logs))


def event_log_scan(spark: SparkSession, tables_dir: str,
                   pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """The events of every listed pipeline's log; an empty list is an error."""
    return events_of_pipelines(_events(spark, tables_dir), pipelines)


def event_type_filter(spark: SparkSession, tables_dir: str, event_type: str = "flow_progress") -> DataFrame:
    """Every logged event of one type, compared exactly."""
    return filter_event_type(_events(spark, tables_dir), event_type)


def event_log_union(spark: SparkSession, tables_dir: str,
                    pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """The listed pipelines' logs combined, every event kept once per listing of its pipeline."""
    return events_of_pipelines(_events(spark, tables_dir), pipelines)


def expectation_explode(spark: SparkSession, tables_dir: str,
                        pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """One row per check reported in a ``flow_progress`` event, with the event's UTC day."""
    return _check_items(spark, tables_dir, pipelines)


def expectation_labels(spark: SparkSession, tables_dir: str,
                       pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """Each distinct check name with its layer and short name."""
    names = _check_items(spark, tables_dir, pipelines).select(F.col("name").alias("expectation")).distinct()
    return label_expectations(names, "expectation").select("expectation", "layer", "expectation_short")


def quality_rollup(spark: SparkSession, tables_dir: str,
                   pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """Check results summed per dataset, check and UTC day, each marked passed or failed."""
    return rollup_quality(_check_items(spark, tables_dir, pipelines))


def quality_report_sorted(spark: SparkSession, tables_dir: str,
                          pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """The eight-column daily quality report ordered by dataset, NULL first."""
    return quality_report(events_of_pipelines(_events(spark, tables_dir), pipelines))


def quality_report_job(spark: SparkSession, tables_dir: str,
                       pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """The whole monitor: the report rebuilt from the logs and published as table
    ``data_quality_log`` (tagged ``bronze``), returned as read back by name."""
    root = new_run_folder(spark, "quality_report")
    logs = events_of_pipelines(_events(spark, tables_dir), pipelines)
    return publish_quality_report(spark, logs, new_schema_name("monitor"), root)


_ITEMS_SQL = """
WITH ev AS (
  SELECT event_id, "timestamp", details FROM pipeline_events
  WHERE pipeline_id IN ('ingest_pairs', 'ingest_accounts', 'ingest_legacy') AND event_type = 'flow_progress'
    AND details IS NOT NULL AND json_valid(details)
), arr AS (
  SELECT event_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS execution_date,
         from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
                   '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]') AS items
  FROM ev
), items AS (
  SELECT event_id, execution_date, unnest(range(len(items))) AS position, items FROM arr
  WHERE items IS NOT NULL AND len(items) > 0
), flat AS (
  SELECT event_id, position::INTEGER AS position, execution_date,
         items[position + 1].name AS name, items[position + 1].dataset AS dataset,
         items[position + 1].passed_records AS passed_records, items[position + 1].failed_records AS failed_records
  FROM items
)
"""

EXPECTATION_EXPLODE_SQL = _ITEMS_SQL + "SELECT * FROM flat"

_LABELS = """
CASE WHEN lower({n}) LIKE '%bronze%' THEN 'bronze' WHEN lower({n}) LIKE '%silver%' THEN 'silver' ELSE 'n/a' END
"""

EXPECTATION_LABELS_SQL = _ITEMS_SQL + f"""
SELECT DISTINCT name AS expectation, {_LABELS.format(n='name')} AS layer,
       substring(name, instr(name, '-') + 1) AS expectation_short
FROM flat
"""

QUALITY_ROLLUP_SQL = _ITEMS_SQL + """
SELECT dataset, name AS expectation, execution_date,
       CASE WHEN sum(failed_records) = 0 THEN 'passed' ELSE 'failed' END AS status,
       sum(passed_records)::BIGINT AS passing_records, sum(failed_records)::BIGINT AS failing_records
FROM flat GROUP BY dataset, name, execution_date
"""

QUALITY_REPORT_SQL = _ITEMS_SQL + f"""
SELECT dataset, {_LABELS.format(n='name')} AS layer, name AS expectation,
       substring(name, instr(name, '-') + 1) AS expectation_short, execution_date,
       CASE WHEN sum(failed_records) = 0 THEN 'passed' ELSE 'failed' END AS status,
       sum(passed_records)::BIGINT AS passing_records, sum(failed_records)::BIGINT AS failing_records
FROM flat GROUP BY dataset, name, execution_date
ORDER BY dataset NULLS FIRST
"""

EVENT_LOG_SCAN_SQL = """
SELECT * FROM pipeline_events WHERE pipeline_id IN ('ingest_pairs', 'ingest_accounts', 'ingest_legacy')
"""

EVENT_TYPE_FILTER_SQL = """
SELECT * FROM pipeline_events WHERE event_type = 'flow_progress'
"""


def check_status_changes(spark: SparkSession, tables_dir: str,
                         pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """Days on which a check's daily status differs from its previous reported day: when a check
    started failing or recovered. The first reported day of a check is not a change."""
    daily = rollup_quality(_check_items(spark, tables_dir, pipelines))
    previous = Window.partitionBy("dataset", "expectation").orderBy("execution_date")
    return (
        daily.withColumn("previous_date", F.lag("execution_date").over(previous))
        .withColumn("previous_status", F.lag("status").over(previous))
        .where(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("status")))
        .select("dataset", "expectation", "previous_date", "previous_status", "execution_date", "status",
                "failing_records")
    )


CHECK_STATUS_CHANGES_SQL = QUALITY_ROLLUP_SQL.replace(
    "SELECT dataset, name AS expectation, execution_date,",
    ", daily AS (SELECT dataset, name AS expectation, execution_date,", 1,
).rstrip() + """)
SELECT dataset, expectation, previous_date, previous_status, execution_date, status, failing_records FROM (
  SELECT *, lag(execution_date) OVER w AS previous_date, lag(status) OVER w AS previous_status
  FROM daily WINDOW w AS (PARTITION BY dataset, expectation ORDER BY execution_date)
) WHERE previous_status IS NOT NULL AND previous_status <> status
"""


def key_check_trend(spark: SparkSession, tables_dir: str, pipelines: Sequence[str] = MONITORED_PIPELINES,
                    days: int = 7) -> DataFrame:
    """Per dataset and check, the failing share over the last ``days`` calendar days, for every day
    with results: shows keys that degrade slowly."""
    group = ["dataset", F.col("name").alias("expectation"), "execution_date"]
    daily = _check_items(spark, tables_dir, pipelines).groupBy(*group).agg(
        F.sum("passed_records").alias("passed"), F.sum("failed_records").alias("failed")
    )
    recent = Window.partitionBy("dataset", "expectation").orderBy(F.unix_date("execution_date")).rangeBetween(1 - days, 0)
    sums = daily.select(
        "dataset", "expectation", "execution_date",
        F.sum("passed").over(recent).alias("passing_records"), F.sum("failed").over(recent).alias("failing_records"),
    )
    total = F.col("passing_records") + F.col("failing_records")
    return sums.withColumn("failing_share", F.try_divide("failing_records", total))


KEY_CHECK_TREND_SQL = _ITEMS_SQL + """
, daily AS (
  SELECT dataset, name AS expectation, execution_date, sum(passed_records) AS p, sum(failed_records) AS f
  FROM flat GROUP BY ALL
), sums AS (
  SELECT dataset, expectation, execution_date, sum(p) OVER w AS p, sum(f) OVER w AS f
  FROM daily
  WINDOW w AS (PARTITION BY dataset, expectation ORDER BY execution_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT dataset, expectation, execution_date, p::BIGINT, f::BIGINT, f / nullif(p + f, 0) FROM sums
"""


def check_change_points(spark: SparkSession, tables_dir: str, pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """Per dataset and check, the day on which its failing share shifted for good, and whether that is
    more than daily noise."""
    daily = _check_items(spark, tables_dir, pipelines).groupBy("dataset", F.col("name").alias("expectation"), "execution_date").agg(
        F.sum("passed_records").alias("passed"), F.sum("failed_records").alias("failed")
    )
    share = F.try_divide("failed", F.col("passed") + F.col("failed"))
    found = change_points(daily.withColumn("share", share).where("share IS NOT NULL"), ["dataset", "expectation"], "execution_date", "share")
    return found.select(
        "dataset", "expectation", F.col("n").cast("int").alias("days"), F.col("change_at").alias("change_date"), F.col("before").alias("share_before"),
        F.col("after").alias("share_after"), "p_value", (F.col("p_value") < 0.05).alias("shifted"),
    )


CHECK_CHANGE_POINTS_SQL = _ITEMS_SQL + """
, daily AS (
  SELECT dataset, name AS expectation, execution_date, sum(failed_records) / nullif(sum(passed_records) + sum(failed_records), 0) AS x
  FROM flat GROUP BY ALL
), s AS (
  SELECT *, dense_rank() OVER (ORDER BY dataset, expectation) AS g, row_number() OVER w AS i, count(*) OVER (PARTITION BY dataset, expectation) AS n
  FROM daily WHERE x IS NOT NULL WINDOW w AS (PARTITION BY dataset, expectation ORDER BY execution_date)
), u AS (
  SELECT a.g, t.i AS t, abs(sum(sign(b.x - a.x))) AS u
  FROM s t JOIN s a ON a.g = t.g AND a.i <= t.i JOIN s b ON b.g = t.g AND b.i > t.i GROUP BY ALL
), k AS (
  SELECT g, u AS k, t FROM u QUALIFY row_number() OVER (PARTITION BY g ORDER BY u DESC, t) = 1
)
SELECT dataset, expectation, n::INTEGER AS days, min(execution_date) FILTER (i = t + 1) AS change_date, avg(x) FILTER (i <= t) AS share_before,
       avg(x) FILTER (i > t) AS share_after, least(1, 2 * exp(-6 * k * k / (n ** 3 + n ** 2))) AS p_value,
       least(1, 2 * exp(-6 * k * k / (n ** 3 + n ** 2))) < 0.05 AS shifted
FROM s JOIN k USING (g) GROUP BY dataset, expectation, n, k
"""


def run_quality_report(spark: SparkSession, tables_dir: str,
                       pipelines: Sequence[str] = MONITORED_PIPELINES) -> DataFrame:
    """Check results summed per refresh run, dataset and check, to find the run in which a check failed.

    An event belongs to the run that its update was started for. Results of updates without a known
    run are summed with a NULL ``run_id``. A NULL failed sum counts as failed.
    """
    logs = filter_event_type(events_of_pipelines(_events(spark, tables_dir), pipelines))
    items = explode_expectations(logs.withColumn("update_id", F.col("origin.update_id")), keep=["pipeline_id", "update_id"])
    # Summed per update first, so the joins take one row per update and check.
    per_update = items.groupBy("pipeline_id", "update_id", "dataset", F.col("name").alias("expectation")).agg(
        F.sum("passed_records").alias("passed"), F.sum("failed_records").alias("failed")
    )
    updates = read_table(spark, tables_dir, "run_updates").select("update_id", "run_id")
    runs = read_table(spark, tables_dir, "refresh_runs").select("run_id", "started_at", "state")
    sums = per_update.join(updates, "update_id", "left").groupBy("pipeline_id", "run_id", "dataset", "expectation").agg(
        F.sum("passed").alias("passing_records"), F.sum("failed").alias("failing_records")
    )
    status = F.when(F.col("failing_records") == 0, "passed").otherwise("failed").alias("status")
    return sums.join(runs, "run_id", "left").select(
        "pipeline_id", "run_id", "started_at", "state", "dataset", "expectation", status, "passing_records", "failing_records"
    )


RUN_QUALITY_REPORT_SQL = _ITEMS_SQL + """
, owned AS (
  SELECT e.pipeline_id, u.run_id, f.dataset, f.name, f.passed_records AS p, f.failed_records AS n
  FROM flat f JOIN pipeline_events e USING (event_id) LEFT JOIN run_updates u ON u.update_id = e.origin.update_id
), sums AS (
  SELECT pipeline_id, run_id, dataset, name, sum(p)::BIGINT AS p, sum(n)::BIGINT AS n FROM owned GROUP BY ALL
)
SELECT sums.pipeline_id, run_id, started_at, state, dataset, name, CASE WHEN n = 0 THEN 'passed' ELSE 'failed' END, p, n
FROM sums LEFT JOIN refresh_runs r USING (run_id)
"""
