"""Tables that a stream keeps: retention, change feed, deletes, history and totals, batch by batch."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.sources import fs
from strata.sources.workspace import new_run_folder
from strata.streaming.history import HistoryTable, with_periods
from strata.streaming.upsert import Scd1Table

SCHEMA = "id bigint, at timestamp, seq bigint, name string, live boolean"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _version(i, day, seq, name="n", live=True):
    return (i, None if day is None else T0 + dt.timedelta(days=day), seq, name, live)


def _run(table, spark, batches, first=0, run_id=None):
    for i, rows in enumerate(batches, first):
        table.stage(spark.createDataFrame(rows, SCHEMA), i)
    return table.publish(run_id)


@pytest.fixture
def path(spark):
    return f"{new_run_folder(spark, 'test-kept')}/t"


def _upsert(spark, path, **kw):
    return Scd1Table(spark, path, ["id"], "at", ["seq"], **kw)


@pytest.mark.parametrize("keep", [1, 2])
def test_storage_does_not_grow_with_the_number_of_runs(spark, path, keep):
    sizes = []
    for run in range(9):
        table = _upsert(spark, path, keep=keep)  # as a new process would
        _run(table, spark, [[_version(i, run, run) for i in range(5)]] * (1 + run % 3), first=3 * run, run_id=f"r{run}")
        assert [r["run_id"] for r in table.stored_states().collect()] == [f"r{i}" for i in range(max(0, run - keep + 1), run + 1)]
        sizes.append(len(fs.glob_files(spark, f"{path}/*/*/part-*")))
    assert sizes[3:6] == sizes[6:9]
    assert [r["is_current"] for r in table.stored_states().collect()] == [False] * (keep - 1) + [True]


def test_a_batch_is_stored_without_a_shuffle_and_read_as_its_latest_versions(spark, path):
    table = _upsert(spark, path)
    batch = spark.createDataFrame([_version(1, day, day) for day in (3, 5, 4)], SCHEMA)
    assert "Exchange" not in table.reduced(batch)._jdf.queryExecution().executedPlan().toString()
    table.stage(batch, 0)
    table.publish()
    assert [r["seq"] for r in table.read().collect()] == [5]


def test_a_first_state_is_written_without_keeping_its_rows_in_memory(spark, path, monkeypatch):
    kept, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda rows, *level: kept.append(rows) or persist(rows, *level))
    table = _upsert(spark, path)
    _run(table, spark, [[_version(1, 0, 0), _version(2, 0, 0)]])
    assert not kept
    _run(table, spark, [[_version(1, 1, 1)]], first=1)
    assert len(kept) == 1 and sorted(r["seq"] for r in table.read().collect()) == [0, 1]


def test_fewer_states_stay_once_fewer_are_wanted(spark, path):
    for run in range(4):
        _run(_upsert(spark, path, keep=4), spark, [[_version(1, run, run)]], first=run)
    table = _upsert(spark, path, keep=2)
    _run(table, spark, [[_version(1, 9, 9)]], first=4)
    assert table.versions() == [3, 4] and table.read().first()["seq"] == 9


def test_a_run_that_stops_while_publishing_changes_nothing(spark, path, monkeypatch):
    table = _upsert(spark, path, feed=True)
    _run(table, spark, [[_version(1, 0, 0)]], run_id="a")
    with monkeypatch.context() as m:
        m.setattr(Scd1Table, "merged", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            _run(table, spark, [[_version(1, 1, 1), _version(2, 1, 1)]], first=1, run_id="b")
    assert table.read().count() == 1 and table.change_feed().count() == 1
    assert _run(_upsert(spark, path, feed=True), spark, [[_version(3, 1, 1)]], first=2, run_id="c")
    assert sorted((r["run_id"], r["change_type"], r["row"]["id"]) for r in table.change_feed().collect()) == [
        ("a", "insert", 1), ("c", "insert", 2), ("c", "insert", 3), ("c", "update", 1)
    ]
    assert not table.publish()


def _batches(seed, n=60):
    """Versions in any order, with ties, NULL keys and times, deletes, and batches delivered twice."""
    rng = random.Random(seed)
    rows = [
        _version(rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, *range(0, 70, 7)]), seq, rng.choice("abc"), rng.choice([True, True, False, None]))
        for seq in range(n)
    ]
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(n), 4))
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
    return rows, [*batches, batches[1]]


def _rank(row):
    return (row[1] is not None, row[1] or T0, row[2])


@pytest.mark.parametrize("seed", range(3))
def test_replaying_the_feed_gives_the_final_state(spark, path, seed):
    rows, batches = _batches(seed)
    table = _upsert(spark, path, feed=True, deleted="live = false")
    for i, batch in enumerate(batches):
        _run(table, spark, [batch], first=i, run_id=str(i))
    latest = {}
    for row in sorted(rows, key=_rank):
        latest[row[0]] = row
    want = {i: row[2] for i, row in latest.items() if row[4] is not False}
    assert {r["id"]: r["seq"] for r in table.read().collect()} == want
    replayed = {}
    for entry in sorted(table.change_feed().collect(), key=lambda e: int(e["run_id"])):
        key, row = entry["row"]["id"], entry["row"]
        assert (key in replayed) == (entry["change_type"] != "insert")
        if key in replayed:
            assert entry["before"]["seq"] == replayed[key]
        replayed.pop(key, None)
        if entry["change_type"] != "delete":
            replayed[key] = row["seq"]
    assert replayed == want


def test_a_late_version_below_a_delete_brings_nothing_back(spark, path):
    table = _upsert(spark, path, deleted="live = false")
    _run(table, spark, [[_version(1, 5, 1, live=False), _version(2, 5, 2)]])
    _run(table, spark, [[_version(1, 4, 9)]], first=1)
    assert [r["id"] for r in table.read().collect()] == [2]
    _run(table, spark, [[_version(1, 6, 3)]], first=2)
    assert sorted(r["id"] for r in table.read().collect()) == [1, 2]


def _periods(rows):
    """The history, key by key."""
    kept = {}
    for row in rows:
        kept[row[0], row[1]] = max(kept.get((row[0], row[1]), row), row, key=lambda r: r[2])
    found = set()
    for key in {k for k, _ in kept}:
        versions = sorted((r for (k, _), r in kept.items() if k == key), key=_rank)
        for row, after in zip(versions, [*versions[1:], None]):
            found.add((row[0], row[1], row[2], after and after[1], after is None))
    return found


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000))
def test_history_is_the_same_for_any_order_batching_and_redelivery(spark, seed):
    rows, batches = _batches(seed, 40)
    table = HistoryTable(spark, f"{new_run_folder(spark, 'test-history')}/t", ["id"], "at", ["seq"])
    _run(table, spark, batches[:2])
    for i, batch in enumerate(batches[2:], 2):
        _run(table, spark, [batch], first=i)
    found = table.read().select("id", "at", "seq", "valid_to", "is_current").collect()
    assert len(found) == len({(r["id"], r["at"]) for r in found})

    def utc(t):
        return t and t.astimezone(dt.timezone.utc)

    assert {(r["id"], utc(r["at"]), r["seq"], utc(r["valid_to"]), r["is_current"]) for r in found} == _periods(rows)


def test_versions_of_a_hot_key_are_ordered_month_by_month(spark):
    rows = spark.createDataFrame([_version(1, d, d) for d in range(0, 365)], SCHEMA)
    found = with_periods(rows, ["id"], "at").collect()
    assert all((r["valid_to"] - r["at"]).days == 1 for r in found if not r["is_current"])
    assert sum(r["is_current"] for r in found) == 1
