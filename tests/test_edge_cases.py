"""Worked edge cases of the key counts, the upsert, lineage names and the report."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.functions.labels import utc_date
from strata.functions.lineage import lineage_name
from strata.jobs.monitor import key_check_trend
from strata.operators.changes import latest_per_key
from strata.operators.expectations import check_counts, key_check_counts, key_checks
from strata.operators.keys import annotate_key_count, duplicate_keys, key_profile
from strata.operators.landing import drop_landing_columns
from strata.operators.monitoring import explode_expectations, quality_report
from strata.plans import Lake, Refresh, TableSpec, refresh_all
from strata.sources.event_log import EVENT_SCHEMA, events_of_pipelines
from strata.streaming.upsert import merge_latest


@pytest.fixture
def keyed(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "id bigint, v string"
    )


def test_key_counts_treat_null_keys_as_unmatched(keyed):
    counts = {r["v"]: r["row_count"] for r in annotate_key_count(keyed, ["id"]).collect()}
    assert counts == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1}


def test_duplicate_keys_group_nulls(keyed):
    assert sorted(duplicate_keys(keyed, ["id"]).collect(), key=str) == sorted(
        [(1, 2), (None, 2)], key=str
    )


def test_both_checks_count_three_and_two(keyed):
    annotated = annotate_key_count(keyed, ["id"])
    got = {r["expectation"]: (r["passed_records"], r["failed_records"])
           for r in check_counts(annotated, "bronze_t", key_checks("bronze", "t", ["id"])).collect()}
    assert got == {"bronze bronze_t - not null id": (3, 2), "bronze bronze_t - unique id": (3, 2)}
    direct = {r["expectation"]: (r["passed_records"], r["failed_records"])
              for r in key_check_counts(keyed, "bronze", "t", ["id"]).collect()}
    assert direct == got


def test_key_rules(spark, keyed):
    with pytest.raises(ValueError):
        annotate_key_count(keyed, [])
    with_count = keyed.withColumn("row_count", F.lit(99).cast("bigint"))
    assert {r["row_count"] for r in annotate_key_count(with_count, ["id"]).collect()} == {1, 2}
    with pytest.raises(ValueError):
        annotate_key_count(with_count, ["row_count"])


def test_key_profile_takes_all_values_from_latest_row(spark):
    df = spark.createDataFrame(
        [(1, 10, "old", 1), (1, 12, None, 2), (1, None, "x", 3), (None, 5, "n", 4), (None, 6, "m", 5)],
        "id bigint, seq bigint, v string, tie bigint",
    )
    got = {r["id"]: (r["seq"], r["v"], r["tie"], r["row_count"])
           for r in key_profile(df, ["id"], "seq", ["tie"]).collect()}
    assert got == {1: (12, None, 2, 3), None: (6, "m", 5, 2)}


BATCHES = [
    [(1, 10, "a"), (2, 10, "b")],
    [(1, 12, "c"), (1, 11, "d"), (3, None, "e")],
    [(2, 9, "late"), (3, 8, "f"), (None, 10, "g"), (None, 11, "h")],
    [(1, 12, "z"), (2, 11, None)],
]
FINAL = {1: "z", 2: None, 3: "f", None: "h"}
SCHEMA = "id bigint, modifiedon bigint, v string"


def _fold(spark, batches, tie=("v",)):
    state = None
    for b in batches:
        state = merge_latest(state, spark.createDataFrame(b, SCHEMA), ["id"], "modifiedon", list(tie))
        state = spark.createDataFrame(state.collect(), SCHEMA)
    return {r["id"]: r["v"] for r in state.collect()}


def test_upsert_batches_reach_the_final_state(spark):
    assert _fold(spark, BATCHES) == FINAL


def test_upsert_in_other_orders_and_with_replays(spark):
    assert _fold(spark, list(reversed(BATCHES))) == FINAL
    assert _fold(spark, [BATCHES[0], BATCHES[1], BATCHES[1], BATCHES[3], BATCHES[2], BATCHES[3]]) == FINAL


def test_upsert_keeps_the_target_row_on_a_full_tie(spark):
    current = spark.createDataFrame([(1, 5, "kept")], "id bigint, modifiedon bigint, v string")
    incoming = spark.createDataFrame([(1, 5, "incoming")], "id bigint, modifiedon bigint, v string")
    merged = merge_latest(current, incoming, ["id"], "modifiedon", [])
    assert [r["v"] for r in merged.collect()] == ["kept"]


def test_batch_latest_row_matches_the_upsert(spark):
    rows = [r for b in BATCHES for r in b]
    got = {r["id"]: r["v"] for r in latest_per_key(spark.createDataFrame(rows, SCHEMA), ["id"], "modifiedon",
                                                   ["v"]).collect()}
    assert got == FINAL


@pytest.mark.parametrize("path,name", [
    ("file:/lake/Data/t/raw/a%20b.parquet", "Data/t/raw/a b.parquet"),
    ("file:/lake/Data/x/MyData/a.parquet", "Data/a.parquet"),
    ("file:/lake/data/a%2Bb.parquet", "file:/lake/data/a%2Bb.parquet"),
    ("dbfs:/m/Data/p/prüfung%20000-1.parquet", "Data/p/prüfung 000-1.parquet"),
    ("dbfs:/m/two\nlines/Data/a.parquet", "Data/a.parquet"),
])
def test_lineage_names(spark, path, name):
    df = spark.createDataFrame([(path,)], "path string")
    assert df.select(lineage_name("path")).first()[0] == name


def test_landing_columns_drop_by_name(spark):
    df = spark.createDataFrame([(1, 2024, "x")], "id bigint, year int, v string")
    assert drop_landing_columns(df).columns == ["id", "v"]


def _event(eid, ts, name, dataset, passed, failed, event_type="flow_progress"):
    item = {"name": name, "dataset": dataset, "passed_records": passed}
    if failed is not None:
        item["failed_records"] = failed
    details = json.dumps({"flow_progress": {"data_quality": {"expectations": [item]}}})
    return (eid, "p", ts, event_type, "INFO", ("p", "f", "u"), details)


def test_report_labels_status_and_sums(spark):
    t = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)
    events = [
        _event("1", t, "bronze bronze_t - not null id", "bronze_t", 3, 2),
        _event("2", t, "bronze bronze_t - not null id", "bronze_t", 5, 0),
        _event("3", t, "silver silver_t - unique id", "silver_t", 5, 0),
        _event("4", t, "silver silver_bronze_medals - unique id", "silver_bronze_medals", 1, 0),
        _event("5", t, "silver silver_a-b - unique id", "silver_a-b", 1, 0),
        _event("6", t, "positive amount", "t", 4, None),
        _event("7", t, "large", "t", 3_000_000_000, 0),
        _event("8", t, "other type", "t", 1, 1, event_type="flow_definition"),
        ("9", "p", t, "flow_progress", "INFO", ("p", "f", "u"), "{}"),
        ("10", "p", t, "flow_progress", "INFO", ("p", "f", "u"),
         '{"flow_progress": {"data_quality": {"expectations": []}}}'),
        # Made-up truncated text: the array is readable but the document is not complete.
        ("11", "p", t, "flow_progress", "INFO", ("p", "f", "u"),
         '{"flow_progress": {"data_quality": {"expectations": [{"name": "broken", "passed_records": 1}]}}, "x": '),
        ("12", "p", t, "flow_progress", "INFO", ("p", "f", "u"), None),
    ]
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    got = {r["expectation"]: (r["layer"], r["expectation_short"], r["status"], r["passing_records"],
                              r["failing_records"], r["execution_date"])
           for r in quality_report(df).collect()}
    day = dt.date(2024, 3, 5)
    assert got == {
        "bronze bronze_t - not null id": ("bronze", " not null id", "failed", 8, 2, day),
        "silver silver_t - unique id": ("silver", " unique id", "passed", 5, 0, day),
        "silver silver_bronze_medals - unique id": ("bronze", " unique id", "passed", 1, 0, day),
        "silver silver_a-b - unique id": ("silver", "b - unique id", "passed", 1, 0, day),
        "positive amount": ("n/a", "positive amount", "failed", 4, None, day),
        "large": ("n/a", "large", "passed", 3_000_000_000, 0, day),
    }


def test_event_day_is_utc_whatever_the_session_zone(spark):
    late = dt.datetime(2024, 3, 5, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(late,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_pipeline_list_rules(spark):
    t = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("1", "a", t, "x", "INFO", None, None), ("2", "b", t, "x", "INFO", None, None)],
                               EVENT_SCHEMA)
    with pytest.raises(ValueError):
        events_of_pipelines(df, [])
    assert events_of_pipelines(df, ["a", "a", "b"]).count() == 3


def test_files_go_to_the_first_completed_run_at_or_after_arrival(spark):
    from strata.operators.refreshes import assign_files_to_runs

    def t(day, hour):
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    runs = spark.createDataFrame([
        (1, "p", t(1, 6), "COMPLETED"), (2, "p", t(2, 6), "FAILED"), (3, "p", t(5, 6), "COMPLETED"),
        (4, "p", t(5, 12), "RUNNING"), (5, "q", t(1, 0), "COMPLETED"),
    ], "run_id bigint, pipeline_id string, started_at timestamp, state string")
    pipelines = spark.createDataFrame([("a", "p"), ("b", "q")], "table_name string, pipeline_id string")
    files = spark.createDataFrame([
        (10, "a", t(1, 1)), (11, "a", t(1, 6)), (12, "a", t(1, 7)), (13, "a", t(3, 0)),
        (14, "a", t(5, 7)), (15, "b", t(2, 0)), (16, "c", t(1, 0)),
    ], "file_id bigint, table_name string, arrived_at timestamp")
    got = {r["file_id"]: r["run_id"] for r in assign_files_to_runs(files, runs, pipelines).collect()}
    assert got == {10: 1, 11: 1, 12: 3, 13: 3, 14: None, 15: None, 16: None}


def test_late_versions_match_a_brute_force_scan(spark):
    from strata.operators.changes import late_versions

    schema = "k bigint, seq bigint, tie bigint, arrived bigint"
    rows = [
        (1, 5, 1, 10), (1, 3, 2, 20), (1, 3, 2, 20), (1, None, 3, 30), (1, 9, 4, 30),
        (None, 1, 5, 10), (None, 0, 6, 11), (2, 1, 7, 10), (2, 2, 8, 10), (2, 1, 9, 12),
    ]

    def rank(r):
        return (r[1] is not None, r[1] if r[1] is not None else 0, r[2])

    expected = []
    for r in rows:
        earlier = [e for e in rows if e[0] == r[0] and e[3] < r[3]]
        if earlier and max(rank(e) for e in earlier) > rank(r):
            expected.append((*r, max(earlier, key=rank)[2]))
    got = [(r["k"], r["seq"], r["tie"], r["arrived"], r["newer"]["tie"])
           for r in late_versions(spark.createDataFrame(rows, schema), ["k"], "seq", ["tie"], "arrived").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_details_must_be_one_complete_document(spark):
    """Check results made up for the test, most of them deliberately broken."""
    good = '{"flow_progress":{"data_quality":{"expectations":[{"name":"n","dataset":"d","passed_records":1,"failed_records":0}]}}}'
    texts = [good, f" {good}\n", good + " xyz", good + good, good + "}", good + "]", good + "," + good, good[:-1], "", None]
    events = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "event_id string, details string")
    items = explode_expectations(events.withColumn("timestamp", F.current_timestamp()))
    assert sorted(r["event_id"] for r in items.collect()) == ["0", "1"]


def test_failing_share_over_seven_days(spark, tmp_path):
    """Check results made up for the test."""
    rows = []
    for day, passed, failed in [(1, 9, 1), (3, 10, 0), (8, "null", 5), (20, "null", 3)]:
        item = f'{{"name":"n","dataset":"d","passed_records":{passed},"failed_records":{failed}}}'
        details = f'{{"flow_progress":{{"data_quality":{{"expectations":[{item}]}}}}}}'
        rows.append((f"e{day}", "ingest_pairs", f"2024-05-{day:02d} 12:00:00", "flow_progress", details))
    events = spark.createDataFrame(rows, "event_id string, pipeline_id string, timestamp string, event_type string, details string")
    events.withColumn("timestamp", F.to_timestamp("timestamp")).write.parquet(f"{tmp_path}/pipeline_events.parquet")
    found = {r["execution_date"].day: tuple(r)[3:] for r in key_check_trend(spark, str(tmp_path)).collect()}
    assert found == {1: (9, 1, 0.1), 3: (19, 1, 0.05), 8: (10, 5, 5 / 15), 20: (None, 3, None)}


def test_refresh_rejects_two_specs_of_one_table(spark, tmp_path):
    specs = [TableSpec("accounts", keys=(key,), sequence="modifiedon") for key in ("id", "email")]
    lake = Lake(root=str(tmp_path), schema="lake", log_root=str(tmp_path / "logs"))
    with pytest.raises(ValueError, match="accounts"):
        refresh_all(spark, specs, lake, {}, Refresh("run", dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)))
