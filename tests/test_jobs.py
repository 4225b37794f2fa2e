"""Every library job against reference SQL run by DuckDB over the same tables."""

import pytest

from strata.jobs import changes, keys, landing, layers, monitor
from tests.helpers import assert_same_rows, duck, tables_dir

JOBS = [
    (changes.latest_per_key_job, changes.LATEST_PAIRS_SQL),
    (changes.late_change_audit, changes.LATE_CHANGE_AUDIT_SQL),
    (changes.current_rows_by_file, changes.CURRENT_ROWS_BY_FILE_SQL),
    (changes.orders_latest_per_customer, changes.ORDERS_LATEST_SQL),
    (landing.drop_landing_columns_job, landing.DROP_LANDING_COLUMNS_SQL),
    (landing.file_lineage, landing.FILE_LINEAGE_SQL),
    (landing.refresh_file_assignment, landing.REFRESH_FILE_ASSIGNMENT_SQL),
    (landing.staging_view, landing.STAGING_VIEW_SQL),
    (keys.key_not_null, keys.KEY_NOT_NULL_SQL),
    (keys.key_unique, keys.KEY_UNIQUE_SQL),
    (keys.annotate_key_count_job, keys.ANNOTATE_KEY_COUNT_SQL),
    (keys.key_profile_job, keys.KEY_PROFILE_SQL),
    (keys.duplicate_keys_job, keys.DUPLICATE_KEYS_SQL),
    (keys.expectation_counts, keys.EXPECTATION_COUNTS_SQL),
    (keys.failed_key_rows_job, keys.FAILED_KEY_ROWS_SQL),
    (keys.lineitem_key_audit, keys.LINEITEM_KEY_AUDIT_SQL),
    (keys.lineitem_duplicate_keys, keys.LINEITEM_DUPLICATE_KEYS_SQL),
    (keys.shared_key_checks, keys.SHARED_KEY_CHECKS_SQL),
    (monitor.event_log_scan, monitor.EVENT_LOG_SCAN_SQL),
    (monitor.event_type_filter, monitor.EVENT_TYPE_FILTER_SQL),
    (monitor.event_log_union, monitor.EVENT_LOG_SCAN_SQL),
    (monitor.expectation_explode, monitor.EXPECTATION_EXPLODE_SQL),
    (monitor.expectation_labels, monitor.EXPECTATION_LABELS_SQL),
    (monitor.quality_rollup, monitor.QUALITY_ROLLUP_SQL),
    (monitor.quality_report_sorted, monitor.QUALITY_REPORT_SQL),
    (monitor.quality_report_job, monitor.QUALITY_REPORT_SQL),
    (layers.silver_projection, layers.SILVER_PROJECTION_SQL),
    (layers.layer_table_write, layers.LAYER_TABLE_WRITE_SQL),
    (layers.layer_table_read, layers.LAYER_TABLE_READ_SQL),
    (landing.refresh_lag, landing.REFRESH_LAG_SQL),
    (landing.redelivered_files, landing.REDELIVERED_FILES_SQL),
    (monitor.check_status_changes, monitor.CHECK_STATUS_CHANGES_SQL),
    (monitor.key_check_trend, monitor.KEY_CHECK_TREND_SQL),
    (monitor.run_quality_report, monitor.RUN_QUALITY_REPORT_SQL),
    (changes.late_change_share, changes.LATE_CHANGE_SHARE_SQL),
    (changes.current_state_age, changes.CURRENT_STATE_AGE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = tables_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, tables, job, sql):
    d, con = tables
    assert_same_rows(job(spark, d), con, sql)


def test_known_lineitem_counts(spark):
    d = tables_dir("sf0.01")
    rows = {r["expectation"]: r for r in keys.lineitem_key_audit(spark, d).collect()}
    unique = rows["bronze bronze_lineitem - unique l_orderkey,l_linenumber"]
    not_null = rows["bronze bronze_lineitem - not null l_orderkey,l_linenumber"]
    assert unique["failed_records"] == 25_953
    assert not_null["failed_records"] == 0
    assert keys.lineitem_duplicate_keys(spark, d).count() == 11_785


def test_known_orders_ties(spark):
    d = tables_dir("sf0.01")
    assert changes.orders_latest_per_customer(spark, d).count() == 1_500


def test_report_is_sorted_by_dataset(spark):
    d = tables_dir("sf0.01")
    datasets = [r["dataset"] for r in monitor.quality_report_sorted(spark, d).collect()]
    assert datasets[0] is None or None not in datasets
    present = [x for x in datasets if x is not None]
    assert present == sorted(present)
    nulls = [i for i, x in enumerate(datasets) if x is None]
    assert nulls == list(range(len(nulls)))
