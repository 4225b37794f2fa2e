"""The layered ("medallion") ingest of one table, and of every table in a list of specs.

::

    landing files ─► raw_<t> ─► scd1_<t> ─► bronze_<t> ─► silver_<t>
                     lineage    latest row   + row_count   - file_name, row_count recomputed
                                per key      2 key checks  2 key checks ─► check events in the log

The raw layer is a stream over newly arrived files; the upsert runs it as a triggered refresh;
bronze and silver are rebuilt in full from the upsert target on every refresh, with their key
checks counted while they are written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.expectations import counts_from_metrics, key_checks
from strata.operators.keys import annotate_key_count
from strata.operators.monitoring import explode_expectations, filter_event_type
from strata.sources.event_log import append_check_event, read_pipeline_logs
from strata.sources.landing import SchemaStore, read_landing_stream, with_lineage
from strata.sources.tables import (
    ensure_schema,
    qualified_name,
    read_layer_table,
    register_staging_view,
    write_layer_table,
)
from strata.plans.spec import TableSpec, validate_specs
from strata.streaming.history import HistoryTable
from strata.streaming.refresh import run_triggered
from strata.streaming.upsert import Scd1Table

TECHNICAL_COLUMNS = ("row_count", "file_name")


@dataclass(frozen=True)
class Lake:
    """Where a deployment keeps its tables.

    ``root/<t>/raw`` is the default landing folder of table ``t``; ``root/<t>/bronze`` and
    ``root/<t>/silver`` hold the layer tables, registered in catalog schema ``schema``;
    ``root/<t>/_state`` holds the upsert target, stream checkpoint and remembered schema (outside
    the landing folder); ``log_root/<pipeline>/system/events`` holds each pipeline's event log.
    """

    root: str
    schema: str
    log_root: str

    def landing(self, table: str) -> str:
        return f"{self.root}/{table}/raw"

    def bronze_path(self, table: str) -> str:
        return f"{self.root}/{table}/bronze"

    def silver_path(self, table: str) -> str:
        return f"{self.root}/{table}/silver"

    def state(self, table: str) -> str:
        return f"{self.root}/{table}/_state"

    def table(self, name: str) -> str:
        return qualified_name(self.schema, name)


@dataclass(frozen=True)
class Refresh:
    """One refresh run: its id names its log events (a retry with the same id replaces them) and
    ``at`` is the event time recorded for them."""

    run_id: str
    at: datetime


@dataclass(frozen=True)
class LandingSource:
    """How to read one table's landing files.

    ``mounts`` maps a path prefix as read to the canonical prefix shown in lineage names;
    ``column_order`` orders columns of the remembered schema; ``max_files_per_trigger`` bounds
    the size of one micro-batch.
    """

    path: str
    mounts: Mapping[str, str] | None = None
    column_order: Sequence[str] | None = None
    max_files_per_trigger: int | None = 1000
    schema: object | None = None


def prepare(spark: SparkSession, lake: Lake) -> None:
    ensure_schema(spark, lake.schema, f"{lake.root}/_catalog/{lake.schema}")


def upsert_target(spark: SparkSession, spec: TableSpec, lake: Lake) -> Scd1Table:
    return Scd1Table(spark, f"{lake.state(spec.name)}/scd1", spec.keys, spec.sequence, spec.tie_break, spec.deleted,
                     spec.keep_states, spec.change_feed)


def history_target(spark: SparkSession, spec: TableSpec, lake: Lake) -> HistoryTable:
    return HistoryTable(spark, f"{lake.state(spec.name)}/scd2", spec.keys, spec.sequence, spec.tie_break or (),
                        spec.keep_states, spec.change_feed)


def raw_layer(spark: SparkSession, spec: TableSpec, lake: Lake, source: LandingSource) -> DataFrame:
    """The raw change stream of a table: new landing files read with the remembered schema
    (merged with newly seen columns first), landing columns dropped and ``file_name`` added.
    Registered as temporary view ``raw_<t>`` tagged ``raw``."""
    if source.schema is not None:
        schema = source.schema
    else:
        store = SchemaStore(spark, f"{lake.state(spec.name)}/schema")
        schema = store.evolve(source.path, spec.file_format, source.column_order)
    stream = read_landing_stream(spark, source.path, schema, spec.file_format, source.max_files_per_trigger)
    raw = with_lineage(stream, mounts=source.mounts)
    if spec.raw_transform is not None:
        raw = spec.raw_transform(raw)
    return register_staging_view(raw, f"raw_{spec.name}", "raw")


def upsert_layer(spark: SparkSession, spec: TableSpec, lake: Lake, raw: DataFrame,
                 after_write: Callable[[int], None] | None = None, run_id: str | None = None) -> int:
    """Apply the raw stream to ``scd1_<t>`` as one triggered run; returns the batches applied."""
    target = upsert_target(spark, spec, lake)
    return run_triggered(raw, target, f"{lake.state(spec.name)}/checkpoint", after_write=after_write, run_id=run_id)


def history_layer(spark: SparkSession, spec: TableSpec, lake: Lake, raw: DataFrame, run_id: str | None = None) -> int:
    """Apply the raw stream to ``scd2_<t>``, the table's history beside its current state, with progress of
    its own; returns the batches applied."""
    target = history_target(spark, spec, lake)
    return run_triggered(raw, target, f"{lake.state(spec.name)}/history_checkpoint", run_id=run_id)


def current_state(spark: SparkSession, spec: TableSpec, lake: Lake) -> DataFrame:
    state = upsert_target(spark, spec, lake).read()
    if state is None:
        raise RuntimeError(f"table {spec.name!r} has no upserted state yet")
    return state


def bronze_layer(spark: SparkSession, spec: TableSpec, lake: Lake, state: DataFrame | None = None) -> list[tuple]:
    """Count keys on the current state, store ``bronze_<t>`` tagged ``bronze`` and return the
    bronze key-check counts ``(dataset, check, passed, failed)``.

    ``state`` defaults to the upsert target's newest snapshot."""
    if state is None:
        state = current_state(spark, spec, lake)
    if spec.bronze_transform is not None:
        state = spec.bronze_transform(state)
    bronze = annotate_key_count(state, spec.keys)
    checks = key_checks("bronze", spec.name, spec.keys)
    metrics = write_layer_table(bronze, lake.table(f"bronze_{spec.name}"), lake.bronze_path(spec.name),
                                "bronze", checks)
    return counts_from_metrics(f"bronze_{spec.name}", checks, metrics)


def silver_layer(spark: SparkSession, spec: TableSpec, lake: Lake) -> list[tuple]:
    """Read ``bronze_<t>`` in full, drop the technical columns, count keys again, store
    ``silver_<t>`` tagged ``silver`` and return the silver key-check counts."""
    bronze = read_layer_table(spark, lake.table(f"bronze_{spec.name}"))
    base = bronze.drop(*[c for c in TECHNICAL_COLUMNS if c in bronze.columns])
    if spec.silver_transform is not None:
        base = spec.silver_transform(base)
    silver = annotate_key_count(base, spec.keys)
    checks = key_checks("silver", spec.name, spec.keys)
    metrics = write_layer_table(silver, lake.table(f"silver_{spec.name}"), lake.silver_path(spec.name),
                                "silver", checks)
    return counts_from_metrics(f"silver_{spec.name}", checks, metrics)


def log_checks(spark: SparkSession, spec: TableSpec, lake: Lake, run: Refresh, counts: Sequence[tuple]) -> None:
    """Append one ``flow_progress`` event per dataset to the table's pipeline log."""
    by_dataset: dict[str, list[tuple]] = {}
    for item in counts:
        by_dataset.setdefault(item[0], []).append(item)
    for dataset, items in by_dataset.items():
        append_check_event(spark, lake.log_root, spec.pipeline, run.run_id, dataset, items, run.at)


def refresh_table(spark: SparkSession, spec: TableSpec, lake: Lake, source: LandingSource, run: Refresh,
                  after_write: Callable[[int], None] | None = None) -> list[tuple]:
    """One refresh of one table through every layer; logs and returns the check counts."""
    prepare(spark, lake)
    raw = raw_layer(spark, spec, lake, source)
    upsert_layer(spark, spec, lake, raw, after_write, run.run_id)
    counts = bronze_layer(spark, spec, lake)
    counts += silver_layer(spark, spec, lake)
    log_checks(spark, spec, lake, run, counts)
    return counts


def refresh_all(spark: SparkSession, specs: Sequence[TableSpec], lake: Lake,
                sources: Mapping[str, LandingSource], run: Refresh) -> DataFrame:
    """Refresh every spec's table, then return the checks this run logged, read back from the
    event logs as one table: ``dataset, expectation, passed_records, failed_records``."""
    specs = validate_specs(specs)
    for spec in specs:
        refresh_table(spark, spec, lake, sources[spec.name], run)
    return logged_checks(spark, lake, sorted({s.pipeline for s in specs}), run.run_id)


def logged_checks(spark: SparkSession, lake: Lake, pipeline_ids: Sequence[str], run_id: str | None = None,
                  with_pipeline: bool = False) -> DataFrame:
    """Check results recorded in the given pipelines' logs (of one run when ``run_id`` is set)."""
    events = read_pipeline_logs(spark, lake.log_root, pipeline_ids)
    if run_id is not None:
        events = events.where(F.col("origin.update_id") == F.lit(run_id))
    items = explode_expectations(filter_event_type(events), keep=["pipeline_id"])
    cols = ["dataset", F.col("name").alias("expectation"), "passed_records", "failed_records"]
    return items.select("pipeline_id", *cols) if with_pipeline else items.select(*cols)


__all__ = [
    "Lake",
    "LandingSource",
    "Refresh",
    "bronze_layer",
    "current_state",
    "history_layer",
    "history_target",
    "log_checks",
    "logged_checks",
    "raw_layer",
    "refresh_all",
    "refresh_table",
    "silver_layer",
    "upsert_layer",
    "upsert_target",
]
