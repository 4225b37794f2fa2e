"""Key operators: how often each key occurs, and the two key checks on every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null, any_null, require_keys
from strata.operators.changes import resolve_tie_break, version_rank

ROW_COUNT = "row_count"


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with their row counts.

    NULL is a value here: rows whose key parts are equal or both NULL form one group. The
    aggregation combines map-side, so a hot key costs one partial count per task.
    """
    keys = require_keys(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(ROW_COUNT))
        .where(F.col(ROW_COUNT) > 1)
    )


def annotate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep every row and append ``row_count``: how many rows share its key.

    A row with a NULL key part never matches another row and gets 1, however often its key
    repeats; that is the count the unique check reads. An existing ``row_count`` that is not a
    key column is replaced.

    Only the repeated keys are joined back (an aggregate, then a left join), so the join's right
    side holds one row per repeated key, and adaptive execution may split a hot key on the left.
    """
    keys = require_keys(keys)
    if ROW_COUNT in keys:
        raise ValueError(f"'{ROW_COUNT}' cannot be a key column: it holds the key count")
    base = df.drop(ROW_COUNT) if ROW_COUNT in df.columns else df
    renamed = [f"__key{i}" for i in range(len(keys))]
    repeated = duplicate_keys(base.where(all_not_null(keys)), keys).select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col(ROW_COUNT).alias("__n")
    )
    cond = [base[k] == repeated[r] for k, r in zip(keys, renamed)]
    return base.join(repeated, cond, "left").select(
        *[base[c] for c in base.columns],
        F.coalesce(repeated["__n"], F.lit(1).cast("bigint")).alias(ROW_COUNT),
    )


def key_check_flags(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``annotate_key_count`` plus ``key_not_null`` and ``key_unique`` (``row_count = 1``)."""
    annotated = annotate_key_count(df, keys)
    return annotated.withColumn("key_not_null", all_not_null(keys)).withColumn(
        "key_unique", F.col(ROW_COUNT) == 1
    )


def failed_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows failing either key check, with ``row_count``, ``fails_not_null`` and ``fails_unique``."""
    annotated = annotate_key_count(df, keys)
    flagged = annotated.withColumn("fails_not_null", any_null(keys)).withColumn(
        "fails_unique", F.col(ROW_COUNT) > 1
    )
    return flagged.where(F.col("fails_not_null") | F.col("fails_unique"))


def key_profile(df: DataFrame, keys: Sequence[str], sequence: str,
                tie_break: Sequence[str] | None = None) -> DataFrame:
    """Per key (NULL a value): ``row_count`` and every other column from the key's latest row.

    One aggregation with ``max_by`` over the whole row, ordered by the version rank, so all
    values come from the same row and a hot key is reduced map-side.
    """
    keys = require_keys(keys)
    tie = resolve_tie_break(df, keys, sequence, tie_break)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    prof = df.groupBy(*keys).agg(
        F.max_by(row, version_rank(sequence, tie)).alias("__latest"),
        F.count(F.lit(1)).alias(ROW_COUNT),
    )
    return prof.select(*keys, *[F.col("__latest")[c].alias(c) for c in others], ROW_COUNT)
