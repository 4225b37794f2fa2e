import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import class_model
from strata.llm.class_model import text_scores
from tests.llm.documents import documents, prose, texts


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 0


def tokens(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


@pytest.fixture(params=[1 << 17, 5])
def known_words(request, monkeypatch):
    """All words known to every task, and next to none."""
    monkeypatch.setattr(class_model, "KNOWN_WORDS", request.param)


def test_counts_and_base_score_equal_their_definition(spark, known_words):
    rows = texts() + [(700, "unheard-of " * 3 + "x" * 100_000, "a"), (701, "x" * 100_000 + " x", "b")]
    docs = documents(spark, rows)
    held = {r["doc_id"]: bool(r["h"]) for r in docs.select("doc_id", held_out().alias("h")).collect()}
    counts = Counter(t for i, text, _ in rows if not held[i] for t in tokens(text))
    n = sum(counts.values())
    want = Counter()
    for i, text, _ in rows:
        base = sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in tokens(text))
        want[i, held[i], len(tokens(text)), sum(t in counts for t in tokens(text)), n, round(base, 5)] += 1
    found = text_scores(docs, held_out()).collect()
    assert Counter((*r[:5], round(r["base_score"], 5)) for r in found) == want
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in found)


def test_word_order_makes_held_out_texts_likelier(spark):
    """Two kinds of words take turns: classes know what comes next, counts alone don't."""
    rng = random.Random(3)
    kinds = [[f"{letter}{i}" for i in range(40)] for letter in "pq"]
    rows = [(i, " ".join(rng.choice(kinds[k % 2]) for k in range(60)), "a") for i in range(400)]
    found = text_scores(documents(spark, rows), held_out()).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (found[0] - found[1]) / found[2] > 0.2


def test_probabilities_add_up(spark):
    """Over all words and one unseen word of each shape, the model's probabilities of the next token sum to one."""
    rng = random.Random(4)
    docs = documents(spark, [(i, prose(rng, 80), "a") for i in range(50)]).withColumn("held_out", F.lit(False))
    known = class_model.vocabulary(class_model.word_counts(docs))
    model = class_model.learn_classes(class_model.neighbours(docs, known), known, rounds=3)
    assert np.allclose((10.0**model.transitions).sum(axis=1), 1)
    assert np.allclose(np.bincount(model.classes, 10.0**model.emissions, class_model.CLASSES), 1)
    within, unseen = class_model._word_terms(model)
    in_shape = known.units > class_model.OWN_UNITS
    mass = 10.0**unseen
    np.add.at(mass, known.units[in_shape] - 1 - class_model.OWN_UNITS, 10.0 ** within[in_shape])
    assert np.allclose(mass, 1)


def test_an_empty_table_gives_no_rows(spark):
    assert text_scores(documents(spark, []), held_out()).count() == 0


def test_texts_are_scored_without_any_to_learn_from(spark):
    found = text_scores(documents(spark, [(1, "some text", "a"), (2, None, "a")]), F.lit(True)).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found) == [(1, 0, 0), (3, 0, 0)]
    assert all(r["base_score"] == 0 and math.isfinite(r["score"]) for r in found)
