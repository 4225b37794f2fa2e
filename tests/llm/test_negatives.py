import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import negatives
from strata.llm.negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score string, block string"


def expected(rows, every, n_positives=5, n_negatives=3):
    """All pairs, one by one."""
    kept = {}
    for i, vector, label in rows:
        if i is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    steps = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (_, v) in kept.items()}
    found = Counter()
    for a in (i for i in kept if i % every == 0):
        ranked = sorted((-sum(x * y for x, y in zip(steps[a], steps[b])), b) for b in kept if b != a)
        same = [(b, -s) for s, b in ranked if kept[b][0] == kept[a][0]][:n_positives]
        for p, high in same:
            hard = [(b, -s) for s, b in ranked if kept[b][0] != kept[a][0] and 50 * high <= -100 * s <= 95 * high][:n_negatives]
            found.update((a, p, rank, b, high, s) for rank, (b, s) in enumerate(hard, 1))
    return found


def made_up(rng, n, spread, scale=1.0):
    """Vectors around one centre per label, with ties, repeated rows and rows that can't take part."""
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [scale * (c + rng.gauss(0, spread)) for c in centres[i * 7 % 4]], i * 7 % 4) for i in range(n)]
    rows += [(n + i, rows[i % 5][1], i % 4) for i in range(20)]
    rows += [(5000, None, 1), (5001, [1.0, None], 1), (5005, [float("nan")] * 8, 1), (5010, [float("inf")] * 8, 2), (5015, [1.0] * 8, None)]
    rows += [(5020, [], 1), (5025, [0.0] * 8, 2), (5030, [0.5] * 3, 3), (None, [1.0] * 8, 1)]
    return rows + [rows[10], rows[10], (10, rows[11][1], 0)]


@pytest.mark.parametrize("spread,scale", [(0.1, 1.0), (1.0, 1.0), (0.5, 3e5)])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, spread, scale):
    for name, value in {"BLOCK_ROWS": 100, "BLOCK_ANCHORS": 30, "RUN": 8}.items():
        monkeypatch.setattr(negatives, name, value)
    rows = made_up(random.Random(2), 300, spread, scale)
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    want = expected([(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows], 5)
    assert want and Counter(map(tuple, found)) == want


def test_bounds_hold_and_leave_out_far_rows():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * np.concatenate([rng.normal([5, 0, 0, 0], 0.2, (50, 4)), rng.normal([0, 5, 0, 0], 0.2, (50, 4)), rng.normal(0, 3, (50, 4))]))
    norms, angles = negatives._angles(vectors, vectors[[0, 60, 120]])
    block = negatives._Block(np.arange(150), np.zeros(150), vectors, norms, angles)
    for start in range(0, 150, 10):
        run = block.take(np.arange(start, start + 10))
        low, high = negatives.score_bounds(block, run)
        scores = vectors @ run.vectors.T
        assert (scores.min(axis=1) >= low).all() and (scores.max(axis=1) <= high).all()
    _, high = negatives.score_bounds(block.take(np.arange(50)), block.take(np.arange(50, 100)))
    assert (high < 0.5 * norms[:50] * norms[50:100].min()).all()


def test_without_rows_or_anchors_there_are_none(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "x", "y", "z")], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
