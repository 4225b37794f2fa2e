"""Triggered refresh: take every file that has arrived, apply it, stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strata.sources import fs
from strata.streaming.staged import StagedTable


def _run(writer: DataStreamWriter, stream: DataFrame) -> None:
    with fs.few_listing_tasks(stream.sparkSession):
        writer.start().awaitTermination()


def run_triggered(stream: DataFrame, target: StagedTable, checkpoint: str, name: str | None = None,
                  after_write: Callable[[int], None] | None = None, run_id: str | None = None,
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Run the stream into ``target`` until everything available now is applied, then stop.

    Progress is kept in ``checkpoint``: the next run reads only files that arrived since. Returns
    the number of micro-batches this run applied (0 when nothing new arrived). A failure inside a
    batch stops the run with an error and leaves the target as it was; the next run replays that
    batch and publishes it with all others that were written. ``run_id`` names this run in the
    target's states and its change feed. ``prepare`` turns a micro-batch into the rows to apply.
    """
    if not fs.exists(target.spark, f"{checkpoint}/commits") and (target.versions() or target.batches()):
        raise RuntimeError(
            f"{target.path} holds data but its stream checkpoint {checkpoint} is missing; "
            "a fresh checkpoint would restart batch ids and apply old files again"
        )
    applied: list[int] = []

    def written(batch_id: int) -> None:
        if after_write is not None:
            after_write(batch_id)
        applied.append(batch_id)

    apply = target.batch_writer(written)
    writer = stream.writeStream.foreachBatch(
        (lambda batch, batch_id: apply(prepare(batch), batch_id)) if prepare else apply
    ).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    _run(writer, stream)
    target.publish(run_id)
    return len(applied)


def run_triggered_append(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> None:
    """Append everything available now to Parquet files at ``path``, then stop.

    The file sink records each batch in its own log, so a replayed batch is written once and
    readers of ``path`` see exactly the committed rows."""
    writer = stream.writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    _run(writer, stream)


def run_triggered_batches(stream: DataFrame, path: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``prepare`` of each micro-batch available now to a folder of its own under ``path``, then stop.

    A replayed batch replaces its folder, so every row is there once. Read ``path`` with
    ``recursiveFileLookup``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True), stream)
