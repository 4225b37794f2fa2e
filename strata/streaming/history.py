"""Type 2 slowly changing dimension kept by a stream: every version of a key with its validity period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import null_safe_equal, require_keys
from strata.streaming.upsert import Scd1Table, replace_rows

VALID_TO, IS_CURRENT = "valid_to", "is_current"


def with_periods(versions: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Add ``valid_to``, the key's next ``sequence`` value, and ``is_current``, true for its last version.

    ``versions`` has one row per key and value of ``sequence``, a date or time; NULL comes first. A key may
    hold a large part of all rows, so its versions are ordered month by month; only the first
    and last of each month meet in one task.
    """
    month = [*keys, F.date_trunc("month", sequence)]
    order = Window.partitionBy(*month).orderBy(F.col(sequence).asc_nulls_first())
    by_month = versions.withColumn(VALID_TO, F.lead(sequence).over(order)).withColumn("__place", F.row_number().over(order))
    is_edge = (F.col("__place") == 1) | F.col(VALID_TO).isNull()
    following = F.lead(sequence).over(Window.partitionBy(*keys).orderBy(F.col(sequence).asc_nulls_first()))
    edges = by_month.where(is_edge).withColumn(VALID_TO, F.coalesce(VALID_TO, following))
    return by_month.where(~is_edge).unionByName(edges).drop("__place").withColumn(IS_CURRENT, F.col(VALID_TO).isNull())


class HistoryTable(Scd1Table):
    """A type 2 target stored under ``path``: one row per key and ``sequence`` value.

    Of several versions of a key with the same ``sequence`` value, the one with the greatest
    ``tie_break`` stays. A version holds from its own value until the key's next one. A version that
    arrives late splits the period it falls into, whatever the order of arrival.
    """

    FIRST_IN_ONE_PASS = False

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sequence: str,
                 tie_break: Sequence[str], keep: int = 2, feed: bool = False):
        if not tie_break:
            raise ValueError("a history needs a column that decides between versions of one time")
        super().__init__(spark, path, [*require_keys(keys), sequence], tie_break[0], tie_break[1:], keep=keep, feed=feed)
        self.entity, self.time = require_keys(keys), sequence

    def changes(self, current: DataFrame | None, staged: DataFrame) -> DataFrame:
        return super().changes(current if current is None else current.drop(VALID_TO, IS_CURRENT), staged)

    def merged(self, current: DataFrame | None, changed: DataFrame) -> DataFrame:
        """Periods are worked out again for the keys with a new version only."""
        if current is None:
            return with_periods(changed, self.entity, self.time)
        touched_keys = changed.select(*self.entity).distinct()
        same = null_safe_equal(current, touched_keys, self.entity)
        versions = current.join(touched_keys, same, "left_semi").drop(VALID_TO, IS_CURRENT)
        renewed = with_periods(replace_rows(versions, changed, self.keys), self.entity, self.time)
        return renewed.unionByName(current.join(touched_keys, same, "left_anti"), allowMissingColumns=True)
