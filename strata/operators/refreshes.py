"""Which triggered refresh run reads which landing file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.labels import utc_date

COMPLETED = "COMPLETED"


def assign_files_to_runs(files: DataFrame, runs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """For each landing file, the first COMPLETED run of its table's pipeline that started at or
    after the file arrived (``run_id`` and ``run_started_at``, both NULL when there is none).

    ``files``: ``file_id, table_name, arrived_at``; ``runs``: ``run_id, pipeline_id, started_at,
    state``; ``pipelines``: ``table_name, pipeline_id``. Runs in other states commit nothing.

    This is an as-of join. A pipeline's first completed run takes everything that arrived up to
    its start; every later run owns the interval after the previous completed run's start up to
    its own. Those intervals are cut into UTC days, so the join is an equi-join on
    ``(pipeline_id, day)`` plus a range filter and no task holds a whole pipeline's files.
    """
    completed = runs.where(F.col("state") == F.lit(COMPLETED)).select("run_id", "pipeline_id", "started_at")
    by_start = Window.partitionBy("pipeline_id").orderBy("started_at", "run_id")
    ranked = completed.withColumn("prev_started", F.lag("started_at").over(by_start)).withColumn(
        "nth", F.row_number().over(by_start)
    )
    first = ranked.where(F.col("nth") == 1).select(
        "pipeline_id", F.col("run_id").alias("first_run_id"), F.col("started_at").alias("first_started")
    )
    later = ranked.where(F.col("nth") > 1).withColumn(
        "day", F.explode(F.sequence(utc_date("prev_started"), utc_date("started_at")))
    )
    f = files.join(pipelines.select("table_name", "pipeline_id"), "table_name", "left").withColumn(
        "day", utc_date("arrived_at")
    )
    f = f.join(first, "pipeline_id", "left")
    d = later.alias("d")
    cond = (
        (f["pipeline_id"] == d["pipeline_id"]) & (f["day"] == d["day"])
        & (f["arrived_at"] > d["prev_started"]) & (f["arrived_at"] <= d["started_at"])
    )
    joined = f.join(d, cond, "left")
    by_first = f["arrived_at"] <= f["first_started"]
    return joined.select(
        f["file_id"], f["table_name"],
        F.when(by_first, f["first_run_id"]).otherwise(F.col("d.run_id")).alias("run_id"),
        F.when(by_first, f["first_started"]).otherwise(F.col("d.started_at")).alias("run_started_at"),
    )
