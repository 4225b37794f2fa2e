"""Predicates over primary-key columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(keys: Sequence[str]) -> list[str]:
    """A key is a non-empty list of column names."""
    if isinstance(keys, str):
        keys = [keys]
    keys = list(keys)
    if not keys:
        raise ValueError("a primary key needs at least one column")
    return keys


def _col(name: str) -> Column:
    # Backticks keep names with dots or spaces intact.
    return F.col("`" + name.replace("`", "``") + "`")


def all_not_null(keys: Sequence[str]) -> Column:
    """True when every key column is non-NULL; never NULL itself (the not-null key check)."""
    return reduce(lambda a, b: a & b, [_col(k).isNotNull() for k in require_keys(keys)])


def any_null(keys: Sequence[str]) -> Column:
    """True when some key column is NULL."""
    return ~all_not_null(keys)


def null_safe_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where NULL equals NULL (Spark plans it as an equi-join)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in require_keys(keys)])
