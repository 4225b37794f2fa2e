"""Removing lines that many documents share.

Hashes of the lines already held by a document live in sorted runs on levels, like the runs of a
log-structured merge tree. A new batch of documents is merge-anti-joined with the runs: lines
found there are held by an earlier batch, the others are new and become a run of their own. Once
``fanout`` runs of one size exist they are merged into one run of the next level, so that a batch
never meets more than ``fanout`` runs per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import SPACES, ascii_lower, packed, stored
from strata.sources import fs
from strata.sources.workspace import new_run_folder


class LineRuns:
    """The runs in ``folder``: Parquet folders named for the first and last batch they cover."""

    SCHEMA = "line binary, holder {id_type}"

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint", fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder.rstrip("/"), fanout
        self.schema = self.SCHEMA.format(id_type=id_type)
        self.made: set[tuple[int, int]] = set()

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.folder}/run-{run[0]:08d}-{run[1]:08d}"

    def runs(self) -> list[tuple[int, int]]:
        """Complete runs, without those that a merged run has replaced."""
        names = fs.complete_children(self.spark, self.folder, "run-")
        found = [(int(n.split("-")[1]), int(n.split("-")[2])) for n in names]
        return [r for r in found if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in found)]

    def read(self, runs: list[tuple[int, int]] | None = None) -> DataFrame:
        """``line, holder`` of every line in the runs; each line once."""
        reader = self.spark.read.schema(self.schema)
        parts = [reader.parquet(self._path(r)) for r in (self.runs() if runs is None else runs)]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], self.schema)

    def add(self, batch: DataFrame) -> None:
        """Give the lines of ``batch`` (``line, holder``, each line once) that no run has to their
        holder, as a new run; then merge full levels."""
        runs = self.runs()
        new = batch.join(self.read(runs).hint("merge"), "line", "left_anti") if runs else batch
        number = max((last for _, last in runs), default=-1) + 1
        self._write(new, (number, number))
        while len(same := self._last_of_one_size()) == self.fanout:
            self._write(self.read(same), (same[0][0], same[-1][1]))
            for run in same:
                if run in self.made:
                    fs.delete(self.spark, self._path(run))

    def _last_of_one_size(self) -> list[tuple[int, int]]:
        runs = self.runs()
        size = runs[-1][1] - runs[-1][0]
        return [r for r in runs[-self.fanout:] if r[1] - r[0] == size]

    def _write(self, lines: DataFrame, run: tuple[int, int]) -> None:
        lines.select("line", "holder").repartitionByRange("line").sortWithinPartitions("line").write.parquet(
            self._path(run)
        )
        self.made.add(run)


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def shared_line_holders(docs: DataFrame, min_docs: int, min_chars: int, batches: int = 4) -> LineRuns:
    """For every line of at least ``min_chars`` found in at least ``min_docs`` documents, the
    greatest document id that has it. Batches go from the greatest ids to the smallest."""
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    keys = lines.select("doc_id", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    slices = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", slices, 1000)).first()[0] or [] if slices else []
    batch = reduce(lambda total, b: total + (F.coalesce(F.col("doc_id") <= b, F.lit(True))).cast("int"), bounds, F.lit(0))
    counts = stored(
        keys.select(_digest(F.col("key")).alias("line"), "doc_id").distinct()
        .groupBy("line", batch.alias("batch")).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("holder")),
        "line-counts",
    )
    shared = counts.groupBy("line").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs).select("line")
    counts = stored(counts.join(shared, "line", "left_semi"), "shared-lines")
    runs = LineRuns(docs.sparkSession, new_run_folder(docs.sparkSession, "line-runs"), dict(docs.dtypes)["doc_id"])
    for number in range(len(bounds) + 1):
        runs.add(counts.where(F.col("batch") == number).select("line", "holder"))
    return runs


def dropped_lines(texts: DataFrame, held: DataFrame, min_chars: int) -> DataFrame:
    """``row, drops``: the hashes of the lines of each row of ``row, doc_id, text`` that another document holds.

    Rows are told apart by their number, so a set never has more lines than its own text, however
    many rows share an id or have none.
    """
    lines = texts.select("row", "doc_id", F.explode(F.split("text", "\n")).alias("line"))
    keys = lines.select("row", "doc_id", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return (
        keys.select("row", "doc_id", _digest(F.col("key")).alias("line"))
        .join(held, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("holder")))
        .groupBy("row").agg(F.collect_set("line").alias("drops"))
    )


def without_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``document``, ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` of every document.

    Lines are compared by ``line_key``. A line of at least ``min_chars`` characters found in at
    least ``min_docs`` documents stays only in the document with the greatest id; there it stays
    as often as it occurs. NULL and empty texts are one empty line. Rows that repeat an id count
    as one document; rows without an id count together as one, with the smallest id.
    """
    numbered = packed(docs, doc_id="doc_id", text="text").withColumn("row", F.monotonically_increasing_id())
    rows = stored(numbered.select("document", "row"), "numbered-rows").select(
        "document", "row", F.col("document.doc_id").alias("doc_id"), F.coalesce("document.text", F.lit("")).alias("text")
    )
    texts = rows.select("row", "doc_id", "text")
    held = shared_line_holders(texts, min_docs, min_chars).read()
    drops = dropped_lines(texts, held, min_chars).withColumnRenamed("row", "drop_row")
    split = F.split("text", "\n")
    kept = F.filter(split, lambda line: ~F.array_contains(F.col("drops"), _digest(line_key(line))))
    joined = rows.join(drops, F.col("row") == F.col("drop_row"), "left")
    kept_lines = F.when(F.col("drops").isNull(), split).otherwise(kept)
    return joined.select("document", "doc_id", F.size(split).cast("long").alias("n_lines"), kept_lines.alias("kept")).select(
        "document", "doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )
