"""Type 1 slowly changing dimension kept by a stream: the latest row per key, no history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import null_safe_equal, require_keys
from strata.operators.changes import latest_per_key, resolve_tie_break, version_rank
from strata.streaming.staged import BEFORE, CHANGE, HELD, StagedTable, aligned


def merge_latest(current: DataFrame | None, changes: DataFrame, keys: Sequence[str], sequence: str,
                 tie_break: Sequence[str] | None = None) -> DataFrame:
    """The target after applying ``changes``: for each key the highest-ranked row among the
    target's row and the changes, the whole row replaced."""
    keys = require_keys(keys)
    tie = resolve_tie_break(changes, keys, sequence, tie_break)
    changed = outranking(current, latest_per_key(changes, keys, sequence, tie), keys, sequence, tie)
    return replace_rows(current, changed.drop(CHANGE, BEFORE), keys)


def outranking(current: DataFrame | None, best: DataFrame, keys: Sequence[str], sequence: str,
               tie_break: Sequence[str], deleted: str | None = None) -> DataFrame:
    """The rows of ``best``, one per key, that replace a row of ``current`` or have a new key.

    A version replaces the target's row only when it ranks strictly higher: on a full tie the
    target's row stays. ``deleted`` is a condition that marks deletes among the rows. The target is
    first cut down to the keys of ``best``; when these are few, adaptive execution broadcasts them
    and the target is never shuffled.
    """
    gone = F.coalesce(F.expr(deleted), F.lit(False)) if deleted else F.lit(False)
    if current is None:
        change = F.when(~gone, "insert")
        return best.select("*", change.alias(CHANGE), F.when(F.lit(False), F.struct(*best.columns)).alias(BEFORE))
    best, current = aligned(best, current), aligned(current, best)
    touched = current.join(best.select(*keys), null_safe_equal(current, best, keys), "left_semi")
    before = touched.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], gone.alias("__was_gone"),
        version_rank(sequence, tie_break).alias("__rank"), F.struct(*best.columns).alias(BEFORE),
    )
    same_key = [F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    change = F.when(gone, F.when(~F.col("__was_gone"), "delete")).when(F.coalesce("__was_gone", F.lit(True)), "insert").otherwise("update")
    return best.join(before, same_key, "left").where(
        F.col("__rank").isNull() | (version_rank(sequence, tie_break) > F.col("__rank"))
    ).select(*best.columns, change.alias(CHANGE), BEFORE)


def replace_rows(current: DataFrame | None, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` in place of those with the same keys."""
    if current is None:
        return changed
    untouched = current.join(changed.select(*keys), null_safe_equal(current, changed, keys), "left_anti")
    return changed.unionByName(untouched, allowMissingColumns=True)


class Scd1Table(StagedTable):
    """A type 1 target stored under ``path``.

    ``deleted`` is a condition (SQL) on a version that deletes its key. Readers don't see such keys,
    but the state keeps the delete with its sequence value, so that an older version that arrives
    later doesn't bring the key back.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sequence: str,
                 tie_break: Sequence[str] | None = None, deleted: str | None = None, keep: int = 2, feed: bool = False):
        super().__init__(spark, path, keep, feed)
        self.keys = require_keys(keys)
        self.sequence = sequence
        self.tie_break = list(tie_break) if tie_break is not None else None
        self.deleted = deleted

    def reduced(self, batch: DataFrame) -> DataFrame:
        """All rows: ``changes`` picks the latest version of each key among all batches of a run at once, so picking it
        here as well would only sort and shuffle the rows once more. Few tasks write few files."""
        return batch.coalesce(2 * self.spark.sparkContext.defaultParallelism)

    def changes(self, current: DataFrame | None, staged: DataFrame) -> DataFrame:
        tie = resolve_tie_break(staged.drop(HELD), self.keys, self.sequence, self.tie_break)
        best = latest_per_key(staged, self.keys, self.sequence, [*tie, HELD]).drop(HELD)
        return outranking(current, best, self.keys, self.sequence, tie, self.deleted)

    def merged(self, current: DataFrame | None, changed: DataFrame) -> DataFrame:
        return replace_rows(current, changed, self.keys)

    def read(self) -> DataFrame | None:
        state = self.state()
        if state is None or self.deleted is None:
            return state
        return state.where(~F.coalesce(F.expr(self.deleted), F.lit(False)))
