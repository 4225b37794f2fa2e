"""Labels derived from check names and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layer_label(name: Column | str) -> Column:
    """``bronze`` if the lower-cased name contains ``bronze``, else ``silver`` if it contains
    ``silver``, else ``n/a`` (also for a NULL name)."""
    lowered = F.lower(_c(name))
    return (
        F.when(lowered.contains("bronze"), F.lit("bronze"))
        .when(lowered.contains("silver"), F.lit("silver"))
        .otherwise(F.lit("n/a"))
    )


def short_check_name(name: Column | str) -> Column:
    """The name after its first ``-``, leading space kept; the whole name when it has no ``-``."""
    c = _c(name)
    # locate() is 0 when there is no dash, so the substring then starts at 1: the whole name.
    return c.substr(F.locate("-", c) + 1, F.length(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))
