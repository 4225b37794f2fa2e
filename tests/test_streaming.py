"""Incremental reads, the streamed upsert, restarts, schema evolution, formats, tables and logs,
each on a small landing zone the test writes itself."""

import datetime as dt
import decimal
import json
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.operators.changes import latest_per_key
from strata.sources import fs, landing
from strata.sources.event_log import append_check_event, read_pipeline_logs
from strata.sources.landing import (
    SchemaChangeError,
    SchemaStore,
    read_landing_batch,
    landing_options,
    read_landing_stream,
    with_lineage,
)
from strata.sources.rescue import new_file_stream, rescuer
from strata.sources.tables import (
    ensure_schema,
    register_staging_view,
    table_quality,
    view_quality,
    write_layer_table,
)
from strata.sources.workspace import new_run_folder, new_schema_name
from strata.operators.expectations import key_checks
from strata.operators.keys import annotate_key_count
from strata.streaming.refresh import run_triggered, run_triggered_append
from strata.streaming.upsert import Scd1Table

SCHEMA = "id bigint, modifiedon timestamp, change_seq bigint, v string"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows(*items):
    return [(i, None if m is None else T0 + dt.timedelta(minutes=m), s, v) for i, m, s, v in items]


def _land(spark, root, name, rows, schema=SCHEMA, file_format="parquet"):
    """Write rows as one file into a staging folder, then move it into the landing folder."""
    staging = f"{root}/_staging/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.format(file_format).options(
        **landing_options(file_format)).save(staging)
    (src,) = fs.data_files(spark, staging)
    dst = f"{root}/landing/Data/t/raw/{name}"
    fs.rename(spark, src, dst)
    return dst


@pytest.fixture
def zone(spark):
    return new_run_folder(spark, "test-zone")


def _target(spark, root):
    return Scd1Table(spark, f"{root}/scd1", ["id"], "modifiedon", ["change_seq"])


def _raw(spark, root, schema=None):
    schema = schema or spark.createDataFrame([], SCHEMA).schema
    return with_lineage(read_landing_stream(spark, f"{root}/landing", schema))


def _state(df):
    return sorted(((r["id"], r["v"]) for r in df.collect()), key=repr)


def test_triggered_runs_read_only_new_files(spark, zone):
    first = _rows((1, 0, 1, "a"), (2, 0, 2, "b"), (1, 5, 3, "c"))
    _land(spark, zone, "a.parquet", first)
    target = _target(spark, zone)
    checkpoint = f"{zone}/checkpoint"
    assert run_triggered(_raw(spark, zone), target, checkpoint) == 1
    assert run_triggered(_raw(spark, zone), target, checkpoint) == 0
    late = _rows((1, 1, 9, "late"), (3, None, 4, "d"), (None, 2, 5, "n"))
    _land(spark, zone, "b.parquet", late)
    assert run_triggered(_raw(spark, zone), target, checkpoint) == 1
    expected = latest_per_key(spark.createDataFrame(first + late, SCHEMA), ["id"], "modifiedon", ["change_seq"])
    assert _state(target.read()) == _state(expected)
    assert {r["file_name"] for r in target.read().collect()} <= {"Data/t/raw/a.parquet", "Data/t/raw/b.parquet"}


def test_stop_between_write_and_progress_loses_nothing(spark, zone):
    rows = _rows((1, 0, 1, "a"), (1, 3, 2, "b"), (2, 1, 3, "c"))
    _land(spark, zone, "a.parquet", rows)
    target = _target(spark, zone)
    checkpoint = f"{zone}/checkpoint"

    def stop(batch_id):
        raise RuntimeError(f"stopped after batch {batch_id}")

    with pytest.raises(StreamingQueryException):
        run_triggered(_raw(spark, zone), target, checkpoint, after_write=stop)
    assert target.batches() == [0] and target.read() is None
    assert run_triggered(_raw(spark, zone), target, checkpoint) == 1
    assert target.versions() == [0]
    assert _state(target.read()) == [(1, "b"), (2, "c")]
    with pytest.raises(RuntimeError):
        run_triggered(_raw(spark, zone), target, f"{zone}/fresh-checkpoint")


def test_a_run_keeps_only_its_last_snapshot(spark, zone):
    for i, name in enumerate(["a.parquet", "b.parquet", "c.parquet"]):
        _land(spark, zone, name, _rows((1, i, i, name), (i + 2, 0, 9, "x")))
    target = _target(spark, zone)
    stream = with_lineage(read_landing_stream(spark, f"{zone}/landing", spark.createDataFrame([], SCHEMA).schema,
                                              max_files_per_trigger=1))
    assert run_triggered(stream, target, f"{zone}/checkpoint") == 3
    assert target.versions() == [2]
    assert _state(target.read()) == sorted([(1, "c.parquet"), (2, "x"), (3, "x"), (4, "x")], key=repr)


def test_a_failed_run_stays_invisible_and_old_snapshots_go(spark, zone):
    target, checkpoint = _target(spark, zone), f"{zone}/checkpoint"
    for i in range(4):
        _land(spark, zone, f"{i}.parquet", _rows((1, i, i, f"v{i}")))
        run_triggered(_raw(spark, zone), target, checkpoint)
        assert target.versions() == [i - 1, i][i == 0:] and target.batches() == []

    def stop(batch_id):
        raise RuntimeError("stopped before the commit")

    _land(spark, zone, "new.parquet", _rows((1, 9, 9, "new")))
    with pytest.raises(StreamingQueryException):
        run_triggered(_raw(spark, zone), target, checkpoint, after_write=stop)
    assert _state(target.read()) == [(1, "v3")]
    assert run_triggered(_raw(spark, zone), target, checkpoint) == 1
    assert _state(target.read()) == [(1, "new")]


def test_append_sink_is_exactly_once(spark, zone):
    _land(spark, zone, "a.parquet", _rows((1, 0, 1, "a"), (1, 0, 1, "a")))
    sink, checkpoint = f"{zone}/sink", f"{zone}/sink-checkpoint"
    run_triggered_append(_raw(spark, zone), sink, checkpoint)
    run_triggered_append(_raw(spark, zone), sink, checkpoint)
    assert spark.read.parquet(sink).count() == 2


def test_schema_store_merges_new_columns_and_rejects_type_changes(spark, zone):
    _land(spark, zone, "a.parquet", [(1, "x")], "id bigint, v string")
    store = SchemaStore(spark, f"{zone}/schema")
    assert store.evolve(f"{zone}/landing").simpleString() == "struct<id:bigint,v:string>"
    _land(spark, zone, "b.parquet", [(2, "y", 3)], "id bigint, v string, extra int")
    assert store.evolve(f"{zone}/landing").simpleString() == "struct<id:bigint,v:string,extra:int>"
    assert SchemaStore(spark, f"{zone}/schema").load().fieldNames() == ["id", "v", "extra"]
    _land(spark, zone, "c.parquet", [(3, 4)], "id bigint, v bigint")
    with pytest.raises(SchemaChangeError):
        store.evolve(f"{zone}/landing")


def test_schema_store_reads_each_file_once(spark, zone):
    store = SchemaStore(spark, f"{zone}/schema")
    staged = _land(spark, zone, "a.parquet", [(1, "x")], "id bigint, v string")
    assert store.evolve(f"{zone}/landing").fieldNames() == ["id", "v"]
    fs.write_text(spark, staged, "no Parquet file any more, so reading it again would fail")
    assert store.evolve(f"{zone}/landing").fieldNames() == ["id", "v"]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_files_keep_the_stored_types(spark, zone, file_format):
    store = SchemaStore(spark, f"{zone}/schema")
    _land(spark, zone, f"a.{file_format}", [(5_000_000_000, 1.5)], "id bigint, w double", file_format)
    kept = store.evolve(f"{zone}/landing", file_format)
    _land(spark, zone, f"b.{file_format}", [(7, None)], "id bigint, w double", file_format)
    assert store.evolve(f"{zone}/landing", file_format) == kept
    assert sorted(r["id"] for r in read_landing_batch(spark, f"{zone}/landing", file_format, kept).collect()) == [7, 5_000_000_000]
    _land(spark, zone, f"c.{file_format}", [("text", 2.5)], "id string, w double", file_format)
    with pytest.raises(Exception, match="FAILFAST|MALFORMED"):
        read_landing_batch(spark, f"{zone}/landing", file_format, store.evolve(f"{zone}/landing", file_format)).collect()


def test_changed_decimals_are_refused_and_new_struct_fields_taken(spark, zone):
    store = SchemaStore(spark, f"{zone}/schema")
    _land(spark, zone, "a.parquet", [(None, (1,))], "d decimal(18,2), s struct<a:int>")
    kept = store.evolve(f"{zone}/landing")
    _land(spark, zone, "b.parquet", [(None, (1, 2))], "d decimal(18,2), s struct<a:int,b:int>")
    assert store.evolve(f"{zone}/landing").simpleString() == "struct<d:decimal(18,2),s:struct<a:int,b:int>>"
    for precision in (20, 16):
        _land(spark, zone, f"c{precision}.parquet", [(None,)], f"d decimal({precision},2)")
        with pytest.raises(SchemaChangeError):
            store.evolve(f"{zone}/landing")
    with pytest.raises(SchemaChangeError):
        read_landing_batch(spark, f"{zone}/landing", expected=kept)


@pytest.mark.parametrize("types", [("decimal(18,2)", "decimal(10,2)"), ("decimal(10,2)", "decimal(18,2)"),
                                   ("struct<a:decimal(9,1)>", "struct<a:decimal(8,1)>")])
def test_decimals_that_differ_between_new_files_are_refused(spark, zone, types):
    """Spark itself would merge them into the wider type."""
    for i, data_type in enumerate(types):
        _land(spark, zone, f"{i}.parquet", [(None,)], f"d {data_type}")
    with pytest.raises(SchemaChangeError):
        read_landing_batch(spark, f"{zone}/landing")
    with pytest.raises(SchemaChangeError):
        SchemaStore(spark, f"{zone}/schema").evolve(f"{zone}/landing")


def test_files_with_equal_schemas_take_no_job_each(spark, zone):
    types = "id bigint, d decimal(18,2)"
    spark.range(40).selectExpr("id", "CAST(id AS decimal(18,2)) AS d").repartition(40).write.parquet(f"{zone}/landing")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = len(jobs(None))
    assert SchemaStore(spark, f"{zone}/schema").evolve(f"{zone}/landing") == spark.createDataFrame([], types).schema
    assert len(jobs(None)) - before < 20


def test_tasks_find_the_files_whose_schemas_differ(spark, zone, monkeypatch):
    read, footer = [], fs.parquet_schema_text
    monkeypatch.setattr(SchemaStore, "FEW", 5, raising=False)
    monkeypatch.setattr(fs, "parquet_schema_text", lambda session, path: (read.append(path), footer(session, path))[1])
    spark.range(20).repartition(20).write.parquet(f"{zone}/landing/old %20+ü")
    spark.range(20).selectExpr("id", "'x' AS added").repartition(20).write.parquet(f"{zone}/landing/new")
    expected = spark.createDataFrame([], "id bigint, added string").schema
    assert set(SchemaStore(spark, f"{zone}/schema").evolve(f"{zone}/landing").fields) == set(expected.fields)
    assert set(read_landing_batch(spark, f"{zone}/landing").columns) == {"id", "added"}
    assert len(read) <= 8
    _land(spark, zone, "text.parquet", [("1",)], "id string")
    with pytest.raises(SchemaChangeError):
        read_landing_batch(spark, f"{zone}/landing")


def test_workers_compare_schemas_without_this_library():
    sent = cloudpickle.dumps(landing._footer_texts())
    subprocess.run([sys.executable, "-I", "-c", "import pickle, sys; pickle.load(sys.stdin.buffer)"], input=sent, check=True, cwd="/")


def test_schema_store_reads_a_bounded_number_of_lists(spark, zone, monkeypatch):
    monkeypatch.setattr(SchemaStore, "LISTS", 3)
    monkeypatch.setattr(SchemaStore, "GROUP", 2)
    store = SchemaStore(spark, f"{zone}/schema")
    for run in range(8):
        for i in range(3 if run == 4 else 1):
            staged = _land(spark, zone, f"{run}-{i}.parquet", [(1, "x")], f"id bigint, c{run} string")
        assert f"c{run}" in store.evolve(f"{zone}/landing").names
        fs.write_text(spark, staged, "no Parquet file any more, so reading it again would fail")
        assert len(store._lists(store._versions())) <= 3
    assert len(store.load().names) == 9


def test_rescue_mode_refuses_no_file_and_loses_no_value(spark, zone):
    kept = spark.createDataFrame([], "id bigint, d decimal(18,2), at timestamp, gone string").schema
    at = dt.datetime(2024, 3, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
    # Made-up values that are hard to keep exactly as JSON.
    _land(spark, zone, "a.parquet", [(1, decimal.Decimal("1.50"), at)], "id bigint, d decimal(18,2), at timestamp")
    _land(spark, zone, "b.parquet", [(2, "1,50 \"Zoë\"\n", (at, [1, None]))], "id bigint, d string, new struct<t:timestamp,l:array<int>>")
    _land(spark, zone, "c.parquet", [("3", None, None)], "id string, d decimal(10,2), `odd name` int")
    _land(spark, zone, "d.parquet", [(4, "{}")], "id bigint, _rescued_data string")
    target, checkpoint = _target(spark, zone), f"{zone}/rescue-checkpoint"
    target.sequence, target.tie_break = "at", ["d", "_rescued_data"]
    assert run_triggered(new_file_stream(spark, f"{zone}/landing"), target, checkpoint, prepare=rescuer(kept)) == 1
    rows = {r["id"]: r for r in target.read().collect()}
    assert len(rows) == 4 and target.read().columns == ["id", "d", "at", "gone", "_rescued_data"]
    assert (rows[1]["d"], rows[1]["_rescued_data"], rows[4]["_rescued_data"]) == (decimal.Decimal("1.50"), None, "{}")
    saved = json.loads(rows[2]["_rescued_data"])
    assert saved["d"] == "1,50 \"Zoë\"\n" and dt.datetime.fromisoformat(saved["new"]["t"]) == at and saved["new"]["l"] == [1, None]
    assert json.loads(rows[None]["_rescued_data"]) == {"id": "3"}
    assert run_triggered(new_file_stream(spark, f"{zone}/landing"), target, checkpoint, prepare=rescuer(kept)) == 0


def test_expected_columns_that_no_file_has_are_not_added(spark, zone):
    _land(spark, zone, "a.parquet", [(1,)], "id bigint")
    _land(spark, zone, "b.parquet", [(2, "x")], "id bigint, late string")
    expected = spark.createDataFrame([], "id bigint, late string, missing int").schema
    assert read_landing_batch(spark, f"{zone}/landing", expected=expected).columns == ["id", "late"]


def test_empty_landing_zone_without_kept_schema_is_an_error(spark, zone):
    with pytest.raises(ValueError):
        SchemaStore(spark, f"{zone}/schema").evolve(f"{zone}/landing")


@pytest.mark.parametrize("file_format", ["json", "csv", "orc", "parquet"])
def test_formats_give_back_the_same_rows(spark, zone, file_format):
    schema = ("id bigint, modifiedon timestamp, name string, balance decimal(18,2), opened date, "
              "active boolean")
    # Made-up values chosen to stress text formats: edge spaces, accents, a newline, quotes.
    rows = [
        (1, dt.datetime(2024, 3, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc), "  Zoë \"Q\" ",
         decimal.Decimal("-12.30"), dt.date(2024, 1, 2), True),
        (2, None, "line\nbreak", None, None, None),
        (None, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "ÄÖÜ,;", decimal.Decimal("0.05"),
         dt.date(1999, 12, 31), False),
    ]
    _land(spark, zone, f"a.{file_format}", rows, schema, file_format)
    expected = spark.createDataFrame(rows, schema)
    stream = read_landing_stream(spark, f"{zone}/landing", expected.schema, file_format)
    sink = f"{zone}/sink"
    run_triggered_append(stream, sink, f"{zone}/checkpoint")
    assert sorted(spark.read.parquet(sink).collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_lineage_of_streamed_files(spark, zone):
    staged = _land(spark, zone, "plain.parquet", _rows((1, 0, 1, "a")))
    fs.rename(spark, staged, f"{zone}/landing/Data/t/raw/a%20b%2Bc.parquet")
    local = fs.qualified(spark, f"{zone}/landing") + "/"
    raw = with_lineage(read_landing_stream(spark, f"{zone}/landing", spark.createDataFrame([], SCHEMA).schema),
                       mounts={local: "dbfs:/mnt/"})
    sink = f"{zone}/sink"
    run_triggered_append(raw, sink, f"{zone}/checkpoint")
    assert [r["file_name"] for r in spark.read.parquet(sink).collect()] == ["Data/t/raw/a b%2Bc.parquet"]


def test_layer_tables_replace_rows_and_keep_their_tag(spark, zone):
    schema = new_schema_name("test")
    ensure_schema(spark, schema, f"{zone}/catalog")
    df = annotate_key_count(spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id bigint, v string"), ["id"])
    checks = key_checks("bronze", "t", ["id"])
    for _ in range(2):
        metrics = write_layer_table(df, f"{schema}.bronze_t", f"{zone}/bronze", "bronze", checks)
    assert metrics == {"rows": 3, "passed_0": 2, "passed_1": 1}
    assert table_quality(spark, f"{schema}.bronze_t") == "bronze"
    assert spark.table(f"{schema}.bronze_t").count() == spark.read.parquet(f"{zone}/bronze").count() == 3


def test_staging_view_is_tagged_and_stores_nothing(spark):
    register_staging_view(spark.range(3), "raw_test_view", "raw")
    assert view_quality(spark, "raw_test_view") == "raw"
    assert spark.sql("SELECT count(*) FROM raw_test_view").first()[0] == 3


def test_event_log_appends_and_retries_replace(spark, zone):
    logs = f"{zone}/logs"
    items = [("bronze_t", "bronze bronze_t - not null id", 3, 2)]
    append_check_event(spark, logs, "p1", "run-1", "bronze_t", items, T0)
    append_check_event(spark, logs, "p1", "run-1", "bronze_t", items, T0)
    append_check_event(spark, logs, "p1", "run-2", "bronze_t", items, T0)
    events = read_pipeline_logs(spark, logs, ["p1", "never_logged"])
    assert events.count() == 2
    assert events.where(F.col("event_type") == "flow_progress").count() == 2


def test_new_files_are_looked_up_with_few_tasks(spark, zone):
    _land(spark, zone, "a.parquet", _rows((1, 0, 1, "a")))
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, during = spark.conf.get(setting), []
    stream = read_landing_stream(spark, f"{zone}/landing", spark.createDataFrame([], SCHEMA).schema)
    target = Scd1Table(spark, f"{zone}/target", ["id"], "modifiedon", ["change_seq"])
    run_triggered(stream, target, f"{zone}/checkpoint", after_write=lambda _: during.append(int(spark.conf.get(setting))))
    assert during == [2 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(setting) == before
