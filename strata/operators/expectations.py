"""Named checks (expectations) and their pass/fail counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null, any_null, require_keys
from strata.operators.keys import ROW_COUNT

COUNTS_SCHEMA = "dataset string, expectation string, passed_records bigint, failed_records bigint"


@dataclass(frozen=True)
class Check:
    """A named boolean condition on a table. A row passes only when the condition is true;
    false and NULL both count as failed. Checks only count: no row is dropped."""

    name: str
    condition: Column


def key_check_names(layer: str, table: str, keys: Sequence[str]) -> tuple[str, str]:
    """Names of the not-null and unique checks of ``<layer>_<table>``."""
    joined = ",".join(require_keys(keys))
    dataset = f"{layer}_{table}"
    return (f"{layer} {dataset} - not null {joined}", f"{layer} {dataset} - unique {joined}")


def key_checks(layer: str, table: str, keys: Sequence[str]) -> list[Check]:
    """The two key checks of a layer table: every key part non-NULL, and ``row_count = 1``."""
    not_null, unique = key_check_names(layer, table, keys)
    return [Check(not_null, all_not_null(keys)), Check(unique, F.col(ROW_COUNT) == 1)]


def check_metrics(checks: Sequence[Check]) -> list[Column]:
    """Aggregates for ``DataFrame.observe`` or ``agg``: the row count and one pass count per check."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(F.coalesce(c.condition, F.lit(False))).alias(f"passed_{i}")
                for i, c in enumerate(checks)]
    return metrics


def check_counts(df: DataFrame, dataset: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``dataset, expectation, passed_records, failed_records``.

    All checks are counted in a single aggregation over ``df``; passed plus failed equals the
    row count."""
    totals = df.agg(*check_metrics(checks))
    items = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(c.name).alias("expectation"),
            F.col(f"passed_{i}").cast("bigint").alias("passed_records"),
            (F.col("rows") - F.col(f"passed_{i}")).cast("bigint").alias("failed_records"),
        )
        for i, c in enumerate(checks)
    ]
    return totals.select(F.inline(F.array(*items)))


def counts_from_metrics(dataset: str, checks: Sequence[Check], metrics: dict) -> list[tuple]:
    """Turn observed metrics (see ``check_metrics``) into ``(dataset, name, passed, failed)``."""
    rows = int(metrics["rows"])
    out = []
    for i, c in enumerate(checks):
        passed = int(metrics[f"passed_{i}"])
        out.append((dataset, c.name, passed, rows - passed))
    return out


def key_check_counts(df: DataFrame, layer: str, table: str, keys: Sequence[str]) -> DataFrame:
    """The two key-check counts of ``<layer>_<table>`` straight from key counts.

    Equal to ``check_counts`` over ``annotate_key_count(df)``, without joining counts back to the
    rows: one aggregation per key (combined map-side, so hot keys are cheap), then one global sum.
    A row fails the unique check when its key has no NULL part and occurs more than once.
    """
    keys = require_keys(keys)
    not_null, unique = key_check_names(layer, table, keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    complete = all_not_null(keys)
    totals = per_key.agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(any_null(keys), F.col("__n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(complete & (F.col("__n") > 1), F.col("__n")).otherwise(0)).alias("dup_rows"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint")
    dups = F.coalesce(F.col("dup_rows"), F.lit(0)).cast("bigint")
    dataset = f"{layer}_{table}"
    items = F.array(
        F.struct(F.lit(dataset).alias("dataset"), F.lit(not_null).alias("expectation"),
                 (rows - nulls).alias("passed_records"), nulls.alias("failed_records")),
        F.struct(F.lit(dataset).alias("dataset"), F.lit(unique).alias("expectation"),
                 (rows - dups).alias("passed_records"), dups.alias("failed_records")),
    )
    return totals.select(F.inline(items))
