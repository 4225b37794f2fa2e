"""The point at which a series shifted for good, by Pettitt's test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_points(series: DataFrame, group: Sequence[str], order: str, value: str) -> DataFrame:
    """``group, n, change_at, before, after, p_value`` of every group with at least two values.

    For a cut after the first t values, U(t) counts the pairs across the cut that rise, minus those that
    fall. The series is cut where that is greatest in size; ``change_at`` is the ``order`` value after the cut,
    ``before`` and ``after`` the means on both sides. Instead of comparing pairs, U(t) is
    t * (n + 1) minus twice the sum of the first t ranks, equal values sharing their mean rank.
    """
    whole, in_order = Window.partitionBy(*group), Window.partitionBy(*group).orderBy(order)
    twice_rank = 2 * F.rank().over(whole.orderBy(value)) + F.count("*").over(Window.partitionBy(*group, value)) - 1
    ranked = series.select(*group, order, value, F.count("*").over(whole).alias("n"), twice_rank.alias("twice_rank")).where("n > 1")
    t = F.row_number().over(in_order)
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = ranked.withColumn("t", t).withColumn("u", F.abs(F.col("t") * (F.col("n") + 1) - F.sum("twice_rank").over(until_now)))
    best = F.max(F.when(F.col("t") < F.col("n"), F.struct(F.col("u"), (-F.col("t")).alias("t")))).over(whole)
    cut = scored.withColumn("k", best["u"]).withColumn("cut", -best["t"])
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    return cut.groupBy(*group, "n", "k").agg(
        F.min(F.when(F.col("t") == F.col("cut") + 1, F.col(order))).alias("change_at"),
        F.avg(F.when(F.col("t") <= F.col("cut"), F.col(value))).alias("before"),
        F.avg(F.when(F.col("t") > F.col("cut"), F.col(value))).alias("after"),
    ).withColumn("p_value", F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n)))).drop("k")
