"""Finding keys: columns that identify rows, keys that differ by a typo, and numbers that never arrived."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, combinations
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Types that never make a key: inexact numbers and nested values.
NO_KEY_TYPES = (T.FloatType, T.DoubleType, T.StructType, T.ArrayType, T.MapType, T.VariantType)
#: An estimate of distinct values below this share of the rows rules a column set out. It is ten times the
#: estimate's standard error of 2 % away from one.
UNIQUE_FROM = 0.8
#: Tables of so many rows are compared by hashes first.
HASHED_FROM = 1_000_000
#: One in so many hashes is looked through first for equal rows.
PARTS = 64
#: So many repeated hashes are compared by their columns at once.
SUSPECTS = 1000


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _repeats(rows: DataFrame, columns: Sequence[str]) -> bool:
    """Whether two rows are equal in ``columns``."""
    counted = rows.groupBy(*map(_column, columns)).agg(F.count("*").alias("__n"))
    return not counted.where(F.col("__n") > 1).isEmpty()


def _unique(rows: DataFrame, n: int, sets: Iterable[Iterable[str]]) -> list[frozenset[str]]:
    """Those of ``sets`` in which no two of the ``n`` rows are equal. Each takes a few short jobs, so several run at once.

    Small tables are compared whole. In others, equal rows have equal hashes. So a set that isn't unique mostly shows it among one in ``PARTS`` of the hashes, and
    for the others only hashes are shuffled; the columns themselves are compared where a hash repeats.
    """
    def is_unique(columns: frozenset[str]) -> bool:
        names = sorted(columns)
        if n < HASHED_FROM:
            return not _repeats(rows, names)
        hashed = F.xxhash64(*map(_column, names))
        if _repeats(rows.where(F.pmod(hashed, F.lit(PARTS)) == 0), names):
            return False
        counted = rows.groupBy(hashed.alias("__hash")).agg(F.count("*").alias("__n")).where(F.col("__n") > 1)
        repeated = [r["__hash"] for r in counted.select("__hash").limit(SUSPECTS).collect()]
        if not repeated:
            return True
        return not _repeats(rows.where(hashed.isin(repeated)), names) and (len(repeated) < SUSPECTS or not _repeats(rows, names))

    sets = [frozenset(s) for s in sets]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [s for s, found in zip(sets, pool.map(is_unique, sets)) if found]


def _largest_without(columns: Sequence[str], keys: Sequence[frozenset[str]]) -> list[frozenset[str]]:
    """The largest sets of columns that hold none of ``keys``."""
    sets = {frozenset(columns)}
    for key in keys:
        smaller = {part for s in sets for part in ([s - {c} for c in key] if key <= s else [s])}
        sets = {s for s in smaller if not any(s < other for other in smaller)}
    return sorted(sets, key=sorted)


def candidate_keys(rows: DataFrame) -> list[tuple[str, ...]]:
    """Every smallest set of columns that identifies the rows of a table, in the table's column order.

    Sets are searched level by level. The largest sets that hold none of the keys found so far show
    where more can be: if rows repeat in such a set, they do in all its subsets. One pass over the
    table estimates the distinct values of many sets at once, and only those that may be unique are
    then counted exactly. Columns with NULLs can't be part of a key.
    """
    names = [f.name for f in rows.schema.fields if not isinstance(f.dataType, NO_KEY_TYPES)]
    n, *filled = rows.agg(F.count("*"), *[F.count(_column(c)) for c in names]).first()
    columns = [c for c, found in zip(names, filled) if found == n]
    if not n or not columns or not _unique(rows, n, [columns]):
        return []
    distinct: dict[str, int] = {}
    keys: list[frozenset[str]] = []
    unique, size = {frozenset(columns)}, 0
    while unique:
        size += 1
        sets = [s for s in combinations(columns, size) if any(u >= set(s) for u in unique)]
        if size > 1:
            sets = [s for s in sets if prod(distinct[c] for c in s) >= UNIQUE_FROM**size * n]
        for group in batched(sets, 20):
            estimates = rows.agg(*[F.approx_count_distinct(F.xxhash64(*map(_column, s)), 0.02) for s in group]).first()
            if size == 1:
                distinct |= {c: estimate for (c,), estimate in zip(group, estimates)}
            keys += _unique(rows, n, [s for s, estimate in zip(group, estimates) if estimate >= UNIQUE_FROM * n])
        larger = {s for s in _largest_without(columns, keys) if len(s) > size}
        unique = (larger & unique) | set(_unique(rows, n, larger - unique))
    return [tuple(c for c in columns if c in key) for key in keys]


def near_equal_keys(rows: DataFrame, group: str, text: str) -> DataFrame:
    """Pairs of ``text`` values of one ``group`` that are equal or one edit apart once lower-cased:
    ``group, text, other_<text>, edits, row_count, other_row_count``.

    Two spellings one edit apart share a string: one of them, or either with one character left out. A
    join on these strings finds all pairs without comparing every two keys; its work grows with the square of a
    key's length, so it is meant for keys, not for texts. Rows with a NULL in either column are left out.
    """
    known = rows.where(F.col(group).isNotNull() & F.col(text).isNotNull()).select(F.col(group).alias("g"), F.col(text).alias("t"))
    keys = known.groupBy("g", "t").agg(F.count("*").alias("n"))
    lower = F.lower("t")
    shortened = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(lower), F.lit(1))),
        lambda i: F.concat(F.substring(lower, F.lit(1), i - 1), F.substring(lower, i + 1, F.length(lower))),
    )
    variants = keys.select("g", "t", "n", F.explode(F.array_distinct(F.concat(F.array(lower), shortened))).alias("variant"))
    a, b = variants.alias("a"), variants.alias("b")
    pairs = a.join(b, (F.col("a.g") == F.col("b.g")) & (F.col("a.variant") == F.col("b.variant")) & (F.col("a.t") < F.col("b.t")))
    edits = F.levenshtein(F.lower("a.t"), F.lower("b.t"))
    return pairs.select(
        F.col("a.g").alias(group), F.col("a.t").alias(text), F.col("b.t").alias(f"other_{text}"), edits.alias("edits"),
        F.col("a.n").alias("row_count"), F.col("b.n").alias("other_row_count"),
    ).where("edits <= 1").distinct()


def missing_numbers(rows: DataFrame, number: str, width: int = 1 << 20) -> DataFrame:
    """``first_missing, last_missing, missing_count`` of every gap between the smallest and the greatest
    value of the whole-number column ``number``.

    Values are taken in ranges of ``width`` numbers, so that no task orders more than that; only the
    borders of the ranges are compared across them.
    """
    values = rows.where(F.col(number).isNotNull()).select(F.col(number).cast("long").alias("v")).distinct().withColumn("range", F.floor(F.col("v") / width))
    inside = values.withColumn("before", F.lag("v").over(Window.partitionBy("range").orderBy("v"))).select("before", "v")
    borders = values.groupBy("range").agg(F.min("v").alias("v"), F.max("v").alias("last"))
    across = borders.withColumn("before", F.lag("last").over(Window.orderBy("range"))).select("before", "v")
    return inside.unionByName(across).where("v > before + 1").select(
        (F.col("before") + 1).alias("first_missing"), (F.col("v") - 1).alias("last_missing"), (F.col("v") - F.col("before") - 1).alias("missing_count")
    )
