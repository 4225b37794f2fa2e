"""Change-feed operators: the latest version of every key, and versions that arrived too late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import null_safe_equal, require_keys


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def resolve_tie_break(df: DataFrame, keys: Sequence[str], sequence: str,
                      tie_break: Sequence[str] | None) -> list[str]:
    """Columns that decide between versions with an equal sequence value, greatest first.

    Without an explicit list, every other orderable column is used, so that the kept row never
    depends on how rows fall into batches.
    """
    if tie_break is not None:
        return list(tie_break)
    skip = set(keys) | {sequence, "file_name"}
    return [f.name for f in df.schema.fields if f.name not in skip and _orderable(f.dataType)]


def version_order(sequence: str, tie_break: Sequence[str]) -> list[Column]:
    """Sort order that puts the winning version first: greatest sequence (NULL lowest), then the
    greatest tie-break values in order."""
    return [F.col(sequence).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]


def version_rank(sequence: str, tie_break: Sequence[str]) -> Column:
    """The same order as one comparable struct: a greater struct is a newer version.

    Struct comparison treats a NULL field as the lowest value, as the upsert does."""
    return F.struct(*[F.col(c) for c in [sequence, *tie_break]])


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str,
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep, for every key, the whole row of its latest version (type 1 semantics).

    Keys compare exactly and NULL equals NULL. The greatest ``sequence`` wins, NULL lowest; ties
    go to ``tie_break``. ``row_number() = 1`` lets Spark cut every key to one row per partition
    before the shuffle, so a hot key sends one row per map task.
    """
    keys = require_keys(keys)
    tie = resolve_tie_break(df, keys, sequence, tie_break)
    window = Window.partitionBy(*keys).orderBy(*version_order(sequence, tie))
    return (
        df.withColumn("__version", F.row_number().over(window))
        .where(F.col("__version") == 1)
        .drop("__version")
    )


def late_versions(rows: DataFrame, keys: Sequence[str], sequence: str, tie_break: Sequence[str],
                  arrival: str = "arrived_at") -> DataFrame:
    """Rows that arrived after a higher-ranked version of their key had already arrived.

    ``rows`` carries an ``arrival`` time per row. A row is late when some row of the same key
    with a strictly earlier arrival ranks higher. The result keeps every late row (repeats
    included) and adds ``newer``, the rank struct of the highest-ranked earlier version.

    The work is split so no single task sees all rows of a hot key: the best rank is first
    aggregated per key and arrival time (with map-side combine), a running maximum is taken
    over those few rows per key, and the rows are joined back on key and arrival.
    """
    keys = require_keys(keys)
    rank = version_rank(sequence, tie_break)
    per_arrival = rows.groupBy(*keys, arrival).agg(F.max(rank).alias("__best"))
    earlier = Window.partitionBy(*keys).orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        per_arrival.withColumn("newer", F.max("__best").over(earlier))
        .where(F.col("newer").isNotNull())
        .drop("__best")
    )
    ranked = rows.withColumn("__rank", rank)
    p = prior.alias("p")
    joined = ranked.join(
        p, null_safe_equal(ranked, p, keys) & (ranked[arrival] == p[arrival]), "inner"
    )
    return joined.where(F.col("p.newer") > F.col("__rank")).select(
        *[ranked[c] for c in rows.columns], F.col("p.newer").alias("newer")
    )
