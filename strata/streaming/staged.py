"""Tables that a stream keeps: staged per micro-batch, published once per run.

What each micro-batch leaves is stored apart::

    <path>/changes/part=0/     (marked with its batch id once complete)

When a run has ended without error, the parts of all its batches are merged into the table at once
and written as a new complete state, which readers see from then on::

    <path>/states/slot=0/      (marked with the last batch it holds, and the run, once complete)

A failed run publishes nothing. Its parts stay, the next run replays the batch that was not
committed, and publishes them with its own. Replaying a batch writes the same part again, so a stop
at any point loses nothing and applies nothing twice. The stream checkpoint and the folders belong
together: a fresh checkpoint would restart the batch ids, so it is refused while any exist.

Storage stays bounded however many runs there are: a new state replaces the oldest one in its slot,
and published parts are emptied and written over by the next run. The state that readers see
is never touched.

With ``feed``, every run also records which rows it changed, for later tables to follow.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs

#: What a run did to a row (``insert``, ``update`` or ``delete``; NULL where readers see no change), and the row it replaced.
CHANGE, BEFORE = "__change", "__before"
#: Among rows that rank alike, the one of the earlier batch stays.
HELD = "__held"


def aligned(rows: DataFrame, other: DataFrame) -> DataFrame:
    """``rows`` with the columns and struct fields that only ``other`` has, as NULL."""
    return rows.unionByName(other.limit(0), allowMissingColumns=True)


class StagedTable:
    """A table stored under ``path``, of which the newest ``keep`` states stay readable.

    A subclass says what a batch leaves (``reduced``), which rows that changes (``changes``) and how
    they get into the table (``merged``).
    """

    #: Whether ``merged`` goes over the changed rows only once when there is no state yet.
    FIRST_IN_ONE_PASS = True

    def __init__(self, spark: SparkSession, path: str, keep: int = 2, feed: bool = False):
        if keep < 1:
            raise ValueError("at least the current state has to be kept")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self.feed = feed

    def reduced(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def changes(self, current: DataFrame | None, staged: DataFrame) -> DataFrame:
        """Rows to store, with columns ``CHANGE`` and ``BEFORE``."""
        raise NotImplementedError

    def merged(self, current: DataFrame | None, changed: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _marked(self, kind: str) -> dict[int, str]:
        """Complete folders by the id they are marked with, in order."""
        found = {}
        for marker in fs.glob_files(self.spark, f"{self.path}/{kind}/*/_id-*"):
            folder, name = marker.rsplit("/", 1)
            found[int(name.rsplit("-", 1)[1])] = folder
        return dict(sorted(found.items()))

    def _write(self, rows: DataFrame, folder: str, number: int, label: str = "") -> None:
        """Replace the contents of ``folder``. They count once the marker is there, and Spark removes
        the old one first."""
        rows.write.mode("overwrite").parquet(folder)
        fs.write_text(self.spark, f"{folder}/_id-{number:012d}", label)

    def _emptied(self, folder: str) -> None:
        self.spark.range(0, 0, 1, 1).write.mode("overwrite").parquet(folder)

    def versions(self) -> list[int]:
        """Ids of the stored states, oldest first: the last batch that each holds."""
        return list(self._marked("states"))

    def batches(self) -> list[int]:
        """Ids of the staged batches that no state holds yet, oldest first."""
        last = max(self.versions(), default=-1)
        return [b for b in self._marked("changes") if b > last]

    def state(self) -> DataFrame | None:
        """All rows of the newest state, or None before the first."""
        states = self._marked("states")
        return self.spark.read.parquet(states[max(states)]) if states else None

    def read(self) -> DataFrame | None:
        """What readers see of the newest state, or None before the first."""
        return self.state()

    def stored_states(self) -> DataFrame:
        """``run_id, state_rows, is_current`` of every state in storage."""
        states = self._marked("states")
        rows = [
            (fs.read_text(self.spark, f"{folder}/_id-{number:012d}") or None, self.spark.read.parquet(folder).count(), number == max(states))
            for number, folder in states.items()
        ]
        return self.spark.createDataFrame(rows, "run_id string, state_rows bigint, is_current boolean")

    def change_feed(self, after: int = -1) -> DataFrame | None:
        """``run_id, change_type, row, before`` of every row that a run changed since the state ``after``, or
        None if there was none; ``before`` is the row it replaced."""
        last = max(self.versions(), default=-1)
        folders = [folder for number, folder in self._marked("feed").items() if after < number <= last]
        return self.spark.read.option("mergeSchema", "true").parquet(*folders) if folders else None

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        """Write what one batch leaves; readers don't see it yet."""
        last = max(self.versions(), default=-1)
        if batch_id > last:
            self._write(self.reduced(batch), f"{self.path}/changes/part={batch_id - last - 1}", batch_id)

    def publish(self, run_id: str | None = None) -> bool:
        """Merge everything staged since the newest state into a new one; False if there is nothing."""
        states, parts = self._marked("states"), self._marked("changes")
        last = max(states, default=-1)
        batches = {b: folder for b, folder in parts.items() if b > last}
        if not batches:
            return False
        with ThreadPoolExecutor(max_workers=8) as pool:
            parquet = list(pool.map(lambda folder: self.spark.read.parquet(folder), batches.values()))
        staged = [part.withColumn(HELD, F.lit(-b)) for b, part in zip(batches, parquet, strict=True)]
        current = self.state()
        changed = self.changes(current, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), staged))
        if not self.feed:
            changed = changed.drop(BEFORE)
        # Rows that are read once are not kept: a first state may hold everything that has landed so far.
        if self.feed or current is not None or not self.FIRST_IN_ONE_PASS:
            changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.feed:
                row = F.struct(*[c for c in changed.columns if c not in (CHANGE, BEFORE)])
                entries = changed.where(F.col(CHANGE).isNotNull()).select(
                    F.lit(run_id).cast("string").alias("run_id"), F.col(CHANGE).alias("change_type"), row.alias("row"), F.col(BEFORE).alias("before")
                )
                # Numbered by the state it starts from: a run that stops here is written over by the next.
                self._write(entries, f"{self.path}/feed/from={last + 1:012d}", last + 1)
            held = list(states.values())[-max(self.keep - 1, 1):]
            slot = next(s for i in range(self.keep + 1) if (s := f"slot={i}") not in {folder.rsplit("/", 1)[1] for folder in held})
            self._write(self.merged(current, changed.drop(CHANGE, BEFORE)), f"{self.path}/states/{slot}", max(batches), run_id or "")
        finally:
            changed.unpersist()
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(self._emptied, [*list(self._marked("states").values())[: -self.keep], *parts.values()]))
        return True

    def batch_writer(self, after_write: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that stages each micro-batch; ``after_write`` runs after it is
        written and before the stream records the batch as done."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.stage(batch, batch_id)
            if after_write is not None:
                after_write(batch_id)
        return write
