"""Pipeline event logs: where they live, how to read them, and how check results are recorded."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.monitoring import FLOW_PROGRESS
from strata.sources import fs

EVENT_SCHEMA = (
    "event_id string, pipeline_id string, timestamp timestamp, event_type string, level string, "
    "origin struct<pipeline_name: string, flow_name: string, update_id: string>, details string"
)


def require_pipelines(pipeline_ids: Sequence[str]) -> list[str]:
    if isinstance(pipeline_ids, str):
        pipeline_ids = [pipeline_ids]
    ids = list(pipeline_ids)
    if not ids:
        raise ValueError("at least one pipeline id is needed to read event logs")
    return ids


def pipeline_log_path(log_root: str, pipeline_id: str) -> str:
    """Folder of one pipeline's event log."""
    return f"{log_root.rstrip('/')}/{pipeline_id}/system/events"


def read_pipeline_log(spark: SparkSession, log_root: str, pipeline_id: str) -> DataFrame:
    """One pipeline's log; empty (with the event schema) when it has never logged."""
    path = pipeline_log_path(log_root, pipeline_id)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def read_pipeline_logs(spark: SparkSession, log_root: str, pipeline_ids: Sequence[str]) -> DataFrame:
    """The logs of every listed pipeline, unioned by column name with duplicates kept: a pipeline
    listed twice contributes its events twice."""
    ids = require_pipelines(pipeline_ids)
    return reduce(lambda a, b: a.unionByName(b), [read_pipeline_log(spark, log_root, p) for p in ids])


def events_of_pipelines(events: DataFrame, pipeline_ids: Sequence[str]) -> DataFrame:
    """The logs of the listed pipelines from one table of events with a ``pipeline_id`` column.

    One scan with an ``IN`` filter that reaches Parquet; a pipeline listed ``n`` times yields its
    events ``n`` times, as a union of the separate logs would.
    """
    ids = require_pipelines(pipeline_ids)
    copies = Counter(ids)
    picked = events.where(F.col("pipeline_id").isin(list(copies)))
    if all(n == 1 for n in copies.values()):
        return picked
    times = F.create_map(*[x for p, n in copies.items() for x in (F.lit(p), F.lit(n))])[F.col("pipeline_id")]
    return picked.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times))).drop("__copy")


def check_event_details(items: Iterable[tuple[str, str, int, int]], status: str = "COMPLETED") -> str:
    """``details`` JSON of a ``flow_progress`` event carrying check results."""
    expectations = [
        {"name": name, "dataset": dataset, "passed_records": int(passed), "failed_records": int(failed)}
        for dataset, name, passed, failed in items
    ]
    return json.dumps(
        {"flow_progress": {"status": status, "data_quality": {"dropped_records": 0,
                                                             "expectations": expectations}}},
        ensure_ascii=False,
    )


def append_check_event(spark: SparkSession, log_root: str, pipeline_id: str, update_id: str,
                       dataset: str, items: Sequence[tuple[str, str, int, int]], at: datetime) -> None:
    """Record the check counts of one dataset in one refresh as a ``flow_progress`` event.

    The log only grows: each (refresh, dataset) writes its own folder, so other events are never
    rewritten, and a retried refresh with the same ``update_id`` replaces its own event instead of
    counting twice.
    """
    event = [(
        f"{update_id}:{dataset}",
        pipeline_id,
        at,
        FLOW_PROGRESS,
        "INFO",
        (pipeline_id, dataset, update_id),
        check_event_details(items),
    )]
    folder = f"{pipeline_log_path(log_root, pipeline_id)}/update={update_id}/flow={dataset}"
    spark.createDataFrame(event, EVENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
