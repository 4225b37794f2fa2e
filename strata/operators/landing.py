"""Operators on landing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Columns that only describe where a landing file sat (its folder date) or what the reader
# could not place; they are not part of the business record.
LANDING_COLUMNS = ("year", "month", "day", "_rescued_data")


def drop_landing_columns(df: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Remove the landing-only columns by name; names that are absent are ignored.

    Dropping is by name, so a business column called ``year`` goes too. Rows are untouched.
    """
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df
