"""Composite flows: table specs, the layered ingest and the quality monitor."""

from strata.plans.medallion import (
    Lake,
    LandingSource,
    Refresh,
    bronze_layer,
    current_state,
    logged_checks,
    raw_layer,
    refresh_all,
    refresh_table,
    silver_layer,
    upsert_layer,
    upsert_target,
)
from strata.plans.quality import REPORT_TABLE, monitor, publish_quality_report
from strata.plans.spec import TableSpec, specs_from_table, validate_specs

__all__ = [
    "Lake",
    "LandingSource",
    "REPORT_TABLE",
    "Refresh",
    "TableSpec",
    "bronze_layer",
    "current_state",
    "logged_checks",
    "monitor",
    "publish_quality_report",
    "raw_layer",
    "refresh_all",
    "refresh_table",
    "silver_layer",
    "specs_from_table",
    "upsert_layer",
    "upsert_target",
    "validate_specs",
]
