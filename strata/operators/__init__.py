"""``DataFrame -> DataFrame`` operators. They only declare plans; Catalyst picks the strategy."""

from strata.operators.changes import late_versions, latest_per_key, version_order, version_rank
from strata.operators.expectations import (
    Check,
    check_counts,
    check_metrics,
    key_check_counts,
    key_check_names,
    key_checks,
)
from strata.operators.keys import (
    annotate_key_count,
    duplicate_keys,
    failed_key_rows,
    key_check_flags,
    key_profile,
)
from strata.operators.landing import LANDING_COLUMNS, drop_landing_columns
from strata.operators.monitoring import (
    explode_expectations,
    filter_event_type,
    label_expectations,
    quality_report,
    rollup_quality,
)
from strata.operators.refreshes import assign_files_to_runs

__all__ = [
    "LANDING_COLUMNS",
    "Check",
    "annotate_key_count",
    "assign_files_to_runs",
    "check_counts",
    "check_metrics",
    "drop_landing_columns",
    "duplicate_keys",
    "explode_expectations",
    "failed_key_rows",
    "filter_event_type",
    "key_check_counts",
    "key_check_flags",
    "key_check_names",
    "key_checks",
    "key_profile",
    "label_expectations",
    "late_versions",
    "latest_per_key",
    "quality_report",
    "rollup_quality",
    "version_order",
    "version_rank",
]
