"""Incremental processing with Structured Streaming: tables kept by a stream, and triggered runs."""

from strata.streaming.history import HistoryTable
from strata.streaming.refresh import run_triggered, run_triggered_append
from strata.streaming.upsert import Scd1Table, merge_latest

__all__ = ["HistoryTable", "Scd1Table", "merge_latest", "run_triggered", "run_triggered_append"]
