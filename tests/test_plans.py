"""Plan shape: built-in expressions only, filters and pruning reaching the scan, a partial
top-1 before the upsert's shuffle."""

import pytest

from strata.jobs import changes, keys, landing, layers, monitor
from strata.jobs.tables import read_table
from strata.operators.monitoring import filter_event_type
from tests.helpers import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    changes.latest_per_key_job, changes.late_change_audit, changes.current_rows_by_file,
    landing.refresh_file_assignment, keys.annotate_key_count_job, keys.key_profile_job,
    keys.shared_key_checks, monitor.quality_report_sorted, layers.silver_projection,
], ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_event_type_filter_reaches_the_scan(spark):
    df = filter_event_type(read_table(spark, tables_dir("sf0.001"), "pipeline_events"))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,flow_progress)]" in _plan(df)


def test_key_checks_read_only_the_key(spark):
    plan = _plan(keys.lineitem_key_audit(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<l_orderkey:bigint,l_linenumber:int>" in plan


def test_latest_row_is_cut_before_the_shuffle(spark):
    df = changes.latest_per_key_job(spark, tables_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
