"""Scoring texts with a class-based bigram language model.

Exchange clustering puts words that stand between the same neighbours into one class. A word's
probability is then that of its class after the class of the word before, times that of the word in
its class: classes are few, so their transitions are well known even where word pairs are rare.

Every word of the corpus is counted. What a task has to hold stays bounded all the same:

- the ``KNOWN_WORDS`` most frequent words travel to every task with their counts. Any other word makes
  up less than ``1 / KNOWN_WORDS`` of all tokens, so that joining their counts meets no hot key;
- the ``OWN_UNITS`` most frequent of these words are moved between classes one by one, all others in
  units of one shape (length and last byte), of which there are at most 4,096.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import stored

KNOWN_WORDS = 1 << 17
OWN_UNITS = 1 << 12
CLASSES = 64
#: Rounds of the exchange; each moves a third of the units.
ROUNDS = 9
SHAPES = 16 * 256
UNITS = 1 + OWN_UNITS + SHAPES
#: The token after the last word of a text. No word is empty.
END = b""
#: Tokens whose neighbours are counted at once.
STRETCH = 4_000_000


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case. A word of over 32 bytes is cut down to a
    digest and its last byte, so that no text without spaces makes the vocabulary large."""
    found = (text or b"").lower().split()
    if found and max(map(len, found)) > 32:
        found = [w if len(w) <= 32 else b"\0" + blake2b(w, digest_size=24).digest() + w[-1:] for w in found]
    return found


def shape(word: bytes) -> int:
    return min(len(word), 15) << 8 | word[-1]


def _shape(word: Column) -> Column:
    """``shape`` as a Spark expression."""
    return F.least(F.length(word), F.lit(15)) * 256 + F.conv(F.hex(F.substring(word, -1, 1)), 16, 10).cast("int")


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held_out = batch.column("held_out").to_pylist()
        counts = Counter(), Counter()
        for text, is_out in zip(_texts(batch), held_out, strict=True):
            counts[is_out].update(words(text))
            counts[is_out][END] += 1
        for is_out in (False, True):
            n = list(counts[is_out].values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts[is_out], pa.binary()), pa.array([0] * len(n) if is_out else n, pa.int64()), pa.array(n, pa.int64())],
                ["word", "n", "n_all"],
            )


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n, n_all``: how often each word occurs in training texts and in all. ``docs`` has
    ``text`` and ``held_out``."""
    found = docs.select("text", "held_out").mapInArrow(_counted, "word binary, n long, n_all long")
    return stored(found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "word-counts")


@dataclass
class Vocabulary:
    """Counts over the whole corpus, and the most frequent words with a number for each."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    unit_counts: np.ndarray
    #: Different training words in every shape, without those that are units of their own.
    shape_words: np.ndarray
    n_tokens: int
    n_words: int
    #: What every rare word's count gives up in favour of words never seen.
    discount: float


def vocabulary(counts: DataFrame) -> Vocabulary:
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    n_tokens, n_words, n_once, n_twice = counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), once, twice).first()
    top = counts.where(F.length("word") > 0).orderBy(F.desc("n_all"), "word").limit(KNOWN_WORDS).select("word", "n").toArrow()
    ends = counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = top["word"].to_pylist()
    n = np.array([ends, *top["n"].to_pylist()], dtype=np.int64)
    numbers = {END: 0} | {word: i for i, word in enumerate(frequent, 1)}
    units = np.array([0, *(1 + OWN_UNITS + shape(word) for word in frequent)], dtype=np.int64)
    own = np.flatnonzero(n[: OWN_UNITS + 1] > 0)
    unit_counts, shape_words = np.zeros(UNITS, np.int64), np.zeros(SHAPES, np.int64)
    shapes = counts.where((F.length("word") > 0) & (F.col("n") > 0)).groupBy(_shape(F.col("word")).alias("shape"))
    for row in shapes.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        unit_counts[1 + OWN_UNITS + row["shape"]], shape_words[row["shape"]] = row["n"], row["words"]
    for i in own[own > 0]:
        unit_counts[units[i]] -= n[i]
        shape_words[units[i] - 1 - OWN_UNITS] -= 1
        units[i] = i
    unit_counts[own] = n[own]
    discount = min(max(n_once / (n_once + 2 * n_twice), 0.1), 0.9) if n_once else 0.5
    return Vocabulary(numbers, n, units, unit_counts, shape_words, n_tokens or 0, n_words or 0, discount)


def _numbered(known: Vocabulary, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
    """All tokens of ``texts`` in a row as word numbers (-1 for words outside ``known``) and units, the place of each text's
    first token, and the words of each text that have no number."""
    numbers: list[int] = []
    others, starts = [], []
    get = known.numbers.get
    for text in texts:
        tokens = words(text)
        found = list(map(get, tokens, repeat(-1)))
        starts.append(len(numbers))
        others.append([w for w, i in zip(tokens, found, strict=True) if i < 0] if -1 in found else [])
        numbers += found
        numbers.append(0)
    ids = np.array(numbers, dtype=np.int64)
    units = known.units[ids]
    units[ids < 0] = [1 + OWN_UNITS + shape(w) for rest in others for w in rest]
    return ids, units, np.array(starts, dtype=np.int64), others


def _before(units: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The unit before each one; a text begins after an end."""
    before = np.roll(units, 1)
    before[starts] = 0
    return before


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes | None]]:
    """Texts in groups of about ``STRETCH`` words."""
    group: list[bytes | None] = []
    size = 0
    for batch in batches:
        for text in _texts(batch):
            group.append(text)
            size += len(text or b"") // 6 + 1
            if size >= STRETCH:
                yield group
                group, size = [], 0
    if group:
        yield group


def neighbours(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``pair, n``: how often a unit follows another in training texts. ``pair`` is the first unit
    times ``UNITS`` plus the second, so there are at most ``UNITS`` squared, however large the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _stretches(batches):
            _, units, starts, _ = _numbered(known, texts)
            pairs, n = np.unique(_before(units, starts) * UNITS + units, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    found = docs.where("NOT held_out").select("text").mapInArrow(count, "pair long, n long")
    return stored(found.groupBy("pair").agg(F.sum("n").alias("n")), "word-neighbours")


def _contexts(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each unit, how often it follows each class, then how often each class follows it."""
    size = UNITS * 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            first, second = np.divmod(batch.column("pair").to_numpy(), UNITS)
            n = batch.column("n").to_numpy()
            total += np.bincount(second * 2 * CLASSES + classes[first], n, size)
            total += np.bincount(first * 2 * CLASSES + CLASSES + classes[second], n, size)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place].astype(np.int64))], ["place", "n"])

    rows = pairs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size)
    found[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return found.reshape(UNITS, 2 * CLASSES)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _exchanged(contexts: np.ndarray, classes: np.ndarray, movable: np.ndarray) -> np.ndarray:
    """Classes after one movable unit after another went where the likelihood of the class bigrams
    gains most. Their neighbours' classes are those at the start."""
    before, after = contexts[:, :CLASSES], contexts[:, CLASSES:]
    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows.T, classes, before)
    size = follows.sum(axis=0)
    moved = classes.copy()
    for unit in movable[before[movable].any(axis=1)]:
        left, right, old = before[unit], after[unit], moved[unit]
        n = left.sum()
        # The unit leaves its class first, so that staying is weighed like any move.
        follows[:, old] = np.maximum(follows[:, old] - left, 0)
        follows[old] = np.maximum(follows[old] - right, 0)
        size[old] -= n
        rows, columns = follows[left > 0], follows[:, right > 0]
        gain = (_xlogx(rows + left[left > 0, None]) - _xlogx(rows)).sum(axis=0)
        gain += (_xlogx(columns + right[right > 0]) - _xlogx(columns)).sum(axis=1)
        new = moved[unit] = np.argmax(gain - 2 * (_xlogx(size + n) - _xlogx(size)))
        follows[:, new] += left
        follows[new] += right
        size[new] += n
    return moved


@dataclass
class ClassModel:
    """Logarithms to base 10: of a class after another, and of a unit in its class."""

    known: Vocabulary
    classes: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def learn_classes(pairs: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> ClassModel:
    """Cluster the units and estimate the model from their neighbours.

    What crosses the driver in each round are the counts of ``UNITS`` units by ``2 * CLASSES`` classes,
    whatever the size of the corpus.
    """
    order = np.argsort(np.argsort(-known.unit_counts, kind="stable"), kind="stable")
    classes = order % CLASSES
    for i in range(rounds):
        contexts = _contexts(pairs, classes)
        classes = _exchanged(contexts, classes, np.flatnonzero(order % 3 == i % 3))
    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows.T, classes, _contexts(pairs, classes)[:, :CLASSES])
    share = (follows.sum(axis=0) + 1) / (follows.sum() + CLASSES)
    transitions = (follows + CLASSES * share) / (follows.sum(axis=1, keepdims=True) + CLASSES)
    weight = known.unit_counts + 0.1
    return ClassModel(known, classes, np.log10(transitions), np.log10(weight / np.bincount(classes, weight, CLASSES)[classes]))


def _word_terms(model: ClassModel) -> tuple[np.ndarray, np.ndarray]:
    """For every known word its logarithm within its unit, and for every shape that of a word never seen."""
    known = model.known
    total = known.unit_counts[1 + OWN_UNITS:] + 1
    unseen = np.log10((known.discount * known.shape_words + 1) / total)
    is_own = known.units <= OWN_UNITS
    shapes = np.where(is_own, 0, known.units - 1 - OWN_UNITS)
    seen = np.log10(np.maximum(known.counts - known.discount, 0.05) / total[shapes])
    return np.where(is_own, 0, np.where(known.counts > 0, seen, unseen[shapes])), unseen


def _scorer(model: ClassModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    known = model.known
    within, unseen = _word_terms(model)
    base = np.log10(known.counts + 1)
    one_token = np.log10(known.n_tokens + known.n_words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, units, starts, others = _numbered(known, _texts(batch))
            is_known = ids >= 0
            classes = model.classes[units]
            inside = np.where(is_known, within[ids], unseen[np.maximum(units - 1 - OWN_UNITS, 0)])
            terms = model.transitions[model.classes[_before(units, starts)], classes] + model.emissions[units] + inside
            n = np.diff([*starts, len(ids)])
            columns = {
                "row": batch.column("row"),
                "n_tokens": pa.array(n),
                "n_known": pa.array(np.add.reduceat((is_known & (known.counts[ids] > 0)).astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(np.where(is_known, base[ids], 0.0), starts) - n * one_token),
                "score": pa.array(np.add.reduceat(terms, starts)),
                "others": pa.array(others, pa.list_(pa.binary())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return score


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of
    every row of ``docs``.

    The model learns from the rows for which ``held_out`` isn't true. Tokens are the words of a text and its
    end, so NULL and empty texts have one. ``n_known`` counts those that occur in training texts,
    which have ``train_tokens`` tokens. ``base_score`` is the logarithm (base 10) of the text's
    probability by word counts alone, each count raised by one; ``score`` that by the class model. Of
    words that never occur in training, either model knows the probability of meeting one, not of
    a certain one. Repeated rows count each time; an empty table gives no rows.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text")
    )
    counts = word_counts(rows)
    known = vocabulary(counts)
    model = learn_classes(neighbours(rows, known), known)
    partly = "row long, n_tokens long, n_known long, base_score double, score double, others array<binary>"
    # Row numbers hold within one reading of the table, so ids and scores come from the same one.
    packed_ids = rows.select(F.struct("row", "doc_id", "held_out").alias("row"), "text")
    scored = stored(
        packed_ids.mapInArrow(_scorer(model), partly.replace("row long", f"row {packed_ids.schema['row'].dataType.simpleString()}")),
        "text-scores",
    )
    _, unseen = _word_terms(model)
    total = known.unit_counts[1 + OWN_UNITS:] + 1
    unseen_weight = F.lit([float(x) for x in 10.0**unseen * total])
    gains = counts.where("n > 0").select(
        "word", F.log10(F.col("n") + 1).alias("base"),
        F.log10(F.greatest(F.col("n") - known.discount, F.lit(0.05)) / F.get(unseen_weight, _shape(F.col("word")))).alias("model"),
    )
    rest = scored.select("row.row", F.explode("others").alias("word")).join(gains, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum("base").alias("base"), F.sum("model").alias("model")
    ).withColumnRenamed("row", "of")
    none = F.lit(0)
    return scored.join(rest, F.col("row.row") == F.col("of"), "left").select(
        "row.doc_id", "row.held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", none)).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("model", none)).alias("score"),
    )
