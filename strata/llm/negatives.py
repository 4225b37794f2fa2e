"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Vectors are compared by the inner product of their components in integer steps, so that scores are
exact. Most pairs are never scored. Each vector is kept with its angles to a few reference
directions; by the triangle inequality the angle between two vectors lies between the difference
and the sum of their angles to any reference. The cosines of these limits times the norms bound the
score, and only rows whose bounds overlap the wanted range are scored.

Rows and anchors are dealt into blocks by their id. A task searches one block of rows for one block
of anchors, so its size never depends on the data, and each anchor takes the best finds of all blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.rows import stored

#: Integer steps per unit of a component.
STEPS = 256
REFERENCES = 16
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 4096
#: Rows that share one bound on their scores.
RUN = 256
ANY = 1 << 62
#: What rounding can add to an angle, far above the error of the arc cosine near zero.
SLACK = 1e-6


def _integers(vectors: pa.ChunkedArray | pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors in integer steps as rows of one matrix; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * filled)


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each reference. A vector of zeros scores zero whatever its angle, so it gets any."""
    norms = np.linalg.norm(vectors, axis=1)
    lengths = np.maximum(norms[:, None] * np.linalg.norm(references, axis=1), 1)
    return norms, np.arccos(np.clip(vectors @ references.T / lengths, -1, 1))


@dataclass
class _Block:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _Block:
        angles = np.stack(table["angles"].to_numpy()) if len(table) else np.zeros((0, REFERENCES))
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), _integers(table["vector"], width), table["norm"].to_numpy(), angles)

    def take(self, order: np.ndarray) -> _Block:
        return _Block(self.ids[order], self.labels[order], self.vectors[order], self.norms[order], self.angles[order])


def score_bounds(anchors: _Block, run: _Block) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that any row of ``run`` can have with each anchor."""
    low, high = run.angles.min(axis=0), run.angles.max(axis=0)
    at = anchors.angles
    nearest = np.maximum(np.maximum(low - at, at - high).max(axis=1), 0)
    # The angle to a row at angle x of the reference is at most the anchor's plus x, and never over a half turn.
    opposite = (at + low <= np.pi) & (at + high >= np.pi)
    farthest = np.where(opposite, np.pi, np.where(at + high < np.pi, at + high, 2 * np.pi - at - low)).min(axis=1)
    greatest = np.cos(np.maximum(nearest - SLACK, 0))
    least = np.cos(np.minimum(farthest + SLACK, np.pi))
    shortest, longest = run.norms.min(), run.norms.max()
    spare = anchors.norms * longest * SLACK + 1
    upper = anchors.norms * greatest * np.where(greatest > 0, longest, shortest) + spare
    lower = anchors.norms * least * np.where(least > 0, shortest, longest) - spare
    return lower, upper


def best_rows(rows: _Block, anchors: _Block, lows: np.ndarray, highs: np.ndarray, same_label: bool, n: int) -> tuple[np.ndarray, ...]:
    """For each anchor and each of its score ranges the ``n`` best rows in it: anchor and range number, row
    id and score. Higher scores come first, ties by smaller id; an anchor's own id is left out."""
    rows = rows.take(np.lexsort((rows.angles.min(axis=1), rows.angles.argmin(axis=1))))
    size = len(rows.ids)
    by_id = np.argsort(rows.ids)
    rank = np.empty(size, np.int64)
    rank[by_id] = np.arange(size)[::-1]
    largest = anchors.norms.max() * rows.norms.max()
    if largest * size >= ANY // 2 or largest >= 1 << 52:  # beyond machine numbers: Python's own integers
        whole = np.frompyfunc(int, 1, 1)
        anchors.vectors, rows.vectors, rank, lows, highs = map(whole, (anchors.vectors, rows.vectors, rank, lows, highs))
    runs = [rows.take(np.arange(i, min(i + RUN, size))) for i in range(0, size, RUN)]
    bounds = [score_bounds(anchors, run) for run in runs]
    # A row's score and its rank among equal scores as one number.
    none = -ANY * size if rank.dtype == object else -ANY
    best = np.full((*lows.shape, n), none, rank.dtype)
    for i in sorted(range(len(runs)), key=lambda i: -bounds[i][1].mean()):
        lower, upper = (b[:, None] for b in bounds[i])
        who = np.flatnonzero(((upper >= np.maximum(lows, best[..., 0] // size)) & (lower <= highs)).any(axis=1))
        if not len(who):
            continue
        scores = (anchors.vectors[who] @ runs[i].vectors.T).astype(rank.dtype)
        fits = (anchors.labels[who, None] == runs[i].labels) == same_label
        fits &= anchors.ids[who, None] != runs[i].ids
        keys = scores * size + rank[i * RUN : i * RUN + RUN]
        for w in range(lows.shape[1]):
            inside = fits & (scores >= lows[who, w, None]) & (scores <= highs[who, w, None])
            found = np.concatenate([best[who, w], np.where(inside, keys, none)], axis=1)
            best[who, w] = np.partition(found, -n, axis=1)[:, -n:]
    anchor, window, place = np.nonzero(best > none)
    keys = best[anchor, window, place]
    ids = rows.ids[by_id[::-1][(keys % size).astype(np.int64)]]
    return anchor, window, ids, (keys // size).astype(np.int64)


def _searcher(same_label: bool, n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: tuple = ([], [], [], [])
        if len(rows) and len(anchors):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (rows, anchors)), 1)
            lows, highs = (np.stack(anchors[name].to_numpy()) for name in ("lows", "highs"))
            block = _Block.of(anchors, width)
            anchor, *rest = best_rows(_Block.of(rows, width), block, lows, highs, same_label, n)
            found = (block.ids[anchor], *rest)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(x, t) for x, t in zip(found, types, strict=True)], ["anchor_id", "range", "id", "score"])

    return search


def _partners(index: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, same_label: bool, n: int) -> DataFrame:
    """``anchor_id, range, rank, id, score``: the ``n`` best rows of all blocks for each range of each anchor."""
    blocks, parts = max(ceil(n_rows / BLOCK_ROWS), 1), max(ceil(n_anchors / BLOCK_ANCHORS), 1)

    def deal(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # New names for the columns, as anchors and rows come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        ).groupBy("block", "part")

    found = deal(index, "block", blocks, "part", parts).cogroup(deal(anchors, "part", parts, "block", blocks)).applyInArrow(
        _searcher(same_label, n), "anchor_id long, range int, id long, score long"
    )
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _percent(value: Column, percent: int, spare: int = 0) -> Column:
    """``percent`` hundredths of a whole number, rounded down, or up with a ``spare`` of 99."""
    rest = F.pmod(value, F.lit(100))
    return F.call_function("div", value - rest, F.lit(100)) * percent + F.call_function("div", rest * percent + spare, F.lit(100))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` chooses the rows to find negatives for. An
    anchor's positives are the ``n_positives`` other rows of its label with the highest scores. For each
    of them come the ``n_negatives`` highest-scoring rows of other labels whose score is between
    ``least`` and ``most`` percent of the positive's: hard, yet unlikely to be unlabelled positives.
    Ties go to the smaller id, and where there are fewer rows, all are returned.

    Rows with a NULL id, label, vector or component, or with a component that isn't finite, take no
    part. Shorter vectors count as if they ended in zeros. Of rows with the same id the one with the
    smallest label, then vector, takes part. Scores have to fit in 64 bits.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(is_anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    sample = rows.orderBy(F.xxhash64("id"), "label", "vector").limit(REFERENCES).select("vector").collect()
    references = _integers(pa.array([r["vector"] for r in sample], pa.list_(pa.float64()))) if sample else np.zeros((1, 1))

    def with_angles(batches):
        for batch in batches:
            found = _integers(batch.column("vector"), references.shape[1])
            known = np.pad(references, ((0, 0), (0, found.shape[1] - references.shape[1])))
            norms, angles = _angles(found, known)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "norm", "angles"])

    one_per_id = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in one_per_id.schema)
    index = stored(one_per_id.mapInArrow(with_angles, f"{types}, norm double, angles array<double>"), "vector-angles")
    n_rows, n_anchors = index.agg(F.count("*"), F.count_if("is_anchor")).first()
    anchors = index.where("is_anchor")

    any_score = anchors.withColumn("lows", F.array(F.lit(-ANY))).withColumn("highs", F.array(F.lit(ANY)))
    positives = stored(
        _partners(index, any_score, n_rows, n_anchors, True, n_positives).groupBy("anchor_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives")
        ),
        "positives",
    )
    # Every anchor has as many ranges; those without a positive are empty.
    scores = F.transform(F.sequence(F.lit(0), F.lit(n_positives - 1)), lambda i: F.get("positives", i)["positive_score"])
    ranges = anchors.join(positives, F.col("id") == F.col("anchor_id")).select(
        *anchors.columns,
        F.transform(scores, lambda s: F.coalesce(_percent(s, least, 99), F.lit(ANY))).alias("lows"),
        F.transform(scores, lambda s: F.coalesce(_percent(s, most), F.lit(-ANY))).alias("highs"),
    )
    negatives = _partners(index, ranges, n_rows, n_anchors, False, n_negatives)
    of = positives.select(F.col("anchor_id").alias("of"), F.posexplode("positives").alias("place", "positive"))
    return negatives.join(of, (F.col("anchor_id") == F.col("of")) & (F.col("range") == F.col("place"))).select(
        "anchor_id", "positive.positive_id", "rank", F.col("id").alias("negative_id"), "positive.positive_score", F.col("score").alias("negative_score")
    )
