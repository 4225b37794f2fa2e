"""Jobs over landing rows and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import lineage_name
from strata.jobs.tables import read_table
from strata.operators.landing import drop_landing_columns
from strata.operators.refreshes import assign_files_to_runs
from strata.sources.tables import register_staging_view


def drop_landing_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``landing_pairs`` without its landing-only columns."""
    return drop_landing_columns(read_table(spark, tables_dir, "landing_pairs"))


DROP_LANDING_COLUMNS_SQL = """
SELECT * EXCLUDE (year, month, day, _rescued_data) FROM landing_pairs
"""


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short lineage name of every landing file, from its full path."""
    files = read_table(spark, tables_dir, "landing_files")
    return files.select("file_id", "path", lineage_name("path").alias("file_name"))


FILE_LINEAGE_SQL = """
SELECT file_id, path, replace(regexp_replace(path, '^.*Data/', 'Data/'), '%20', ' ') AS file_name
FROM landing_files
"""


def refresh_file_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landing file, the triggered refresh run that first reads it."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "table_name", "arrived_at")
    runs = read_table(spark, tables_dir, "refresh_runs")
    specs = read_table(spark, tables_dir, "table_specs")
    return assign_files_to_runs(files, runs, specs)


REFRESH_FILE_ASSIGNMENT_SQL = """
SELECT f.file_id, f.table_name,
       arg_min(r.run_id, r.started_at) AS run_id, min(r.started_at) AS run_started_at
FROM landing_files f
LEFT JOIN table_specs s ON s.table_name = f.table_name
LEFT JOIN refresh_runs r
  ON r.pipeline_id = s.pipeline_id AND r.state = 'COMPLETED' AND r.started_at >= f.arrived_at
GROUP BY f.file_id, f.table_name
"""


def staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``landing_pairs`` without landing columns, named as temporary view ``raw_pairs`` (tagged
    ``raw``) and read back by name; the view stores nothing."""
    register_staging_view(drop_landing_columns(read_table(spark, tables_dir, "landing_pairs")), "raw_pairs", "raw")
    return spark.sql("SELECT * FROM raw_pairs")


STAGING_VIEW_SQL = DROP_LANDING_COLUMNS_SQL


def refresh_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each landing file waited for the triggered refresh that reads it: the file's
    arrival, the run that takes it and the wait in seconds (NULL while no run has taken it)."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "table_name", "arrived_at")
    runs = read_table(spark, tables_dir, "refresh_runs")
    specs = read_table(spark, tables_dir, "table_specs")
    taken = assign_files_to_runs(files, runs, specs)
    return taken.join(files.select("file_id", "arrived_at"), "file_id").select(
        "file_id", "table_name", "arrived_at", "run_id", "run_started_at",
        ((F.unix_micros("run_started_at") - F.unix_micros("arrived_at")) / 1e6).alias("wait_seconds"),
    )


REFRESH_LAG_SQL = """
WITH a AS (
  SELECT f.file_id, f.table_name, f.arrived_at,
         arg_min(r.run_id, r.started_at) AS run_id, min(r.started_at) AS run_started_at
  FROM landing_files f
  LEFT JOIN table_specs s ON s.table_name = f.table_name
  LEFT JOIN refresh_runs r
    ON r.pipeline_id = s.pipeline_id AND r.state = 'COMPLETED' AND r.started_at >= f.arrived_at
  GROUP BY f.file_id, f.table_name, f.arrived_at
)
SELECT *, (epoch_us(run_started_at) - epoch_us(arrived_at)) / 1e6 AS wait_seconds FROM a
"""


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files of ``pairs`` that repeat versions first delivered by an earlier file.

    A version is identified by its ``change_seq``; its first delivery is the earliest-arriving
    file holding it (then the lowest file id). Per later file: how many of its rows repeat an
    earlier delivery and from how many earlier files. One aggregation per version and a join
    back; no pairs of files are formed."""
    pairs = read_table(spark, tables_dir, "landing_pairs").select("change_seq", "file_id")
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "arrived_at")
    rows = pairs.join(files, "file_id")
    first = rows.groupBy("change_seq").agg(
        F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first_file_id")
    )
    repeats = rows.join(first, "change_seq").where(F.col("file_id") != F.col("first_file_id"))
    return repeats.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("repeated_rows"),
        F.count_distinct("first_file_id").alias("earlier_files"),
    )


REDELIVERED_FILES_SQL = """
WITH r AS (SELECT p.change_seq, p.file_id, f.arrived_at FROM landing_pairs p JOIN landing_files f USING (file_id)),
first AS (SELECT change_seq, arg_min(file_id, (arrived_at, file_id)) AS first_file_id FROM r GROUP BY change_seq)
SELECT r.file_id, count(*)::BIGINT AS repeated_rows, count(DISTINCT first.first_file_id)::BIGINT AS earlier_files
FROM r JOIN first USING (change_seq) WHERE r.file_id <> first.first_file_id
GROUP BY r.file_id
"""
