"""Near-duplicate documents by SimHash.

A fingerprint's bit is set when more than half of the document's shingle hashes have it set.
Two documents are linked when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form components.

Links are found by joining binary tries of fingerprints with themselves: pairs of trie nodes are
followed downwards together, the bits in which they differ add up, and a pair is given up once
they exceed ``max_bits``. The tries are cut into independent ones first. Of ``max_bits + 1``
parts of a fingerprint, two linked fingerprints share at least one, so every fingerprint joins
one trie per part, together with those that have the same bits there. Only distinct fingerprints
take part, and each task reports no more links than it needs to connect what it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.rows import packed, stored, unpacked

BITS = 64
SEED = 42
#: Node pairs followed at a time, and leaf pairs below which two nodes are compared directly.
PAIRS_AT_A_TIME, DIRECT = 1 << 16, 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text, signed as Spark's long; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    n = max(len(words) - shingle_words + 1, 1)
    if not words:
        return 0
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 15):
        part = words[start : start + (1 << 15) + shingle_words - 1] if n > 1 else words
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False)) if n > 1 else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(text)


def _unite(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> bool:
    """Give linked positions the same, smallest label. Labels of labels are themselves."""
    changed = False
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return changed
        changed, left, right = True, left[apart], right[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def trie_links(tries: np.ndarray, values: np.ndarray, max_bits: int, top: int = BITS - 1) -> np.ndarray:
    """Connect values of the same trie that differ in at most ``max_bits`` bits.

    Both arrays are sorted by trie, then value. A trie node is a range of positions whose values
    agree above some bit. Returns, for every position, the first position of its component.
    """
    n = len(values)
    label = np.arange(n)
    starts = np.flatnonzero(np.r_[True, tries[1:] != tries[:-1]]) if n else np.zeros(0, int)
    ends = np.r_[starts[1:], n]
    ones: dict[int, np.ndarray] = {}
    several = ends - starts > 1
    first = np.stack([starts[several], ends[several], starts[several], ends[several], np.zeros(several.sum(), int)])
    stack = [(top, first[:, i : i + PAIRS_AT_A_TIME]) for i in range(0, first.shape[1], PAIRS_AT_A_TIME)]
    changes = np.arange(n)
    while stack:
        bit, pairs = stack.pop()
        a0, a1, b0, b1, _ = pairs
        joined = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (label[a0] == label[b0])
        pairs = pairs[:, ~joined]
        a0, a1, b0, b1, differing = pairs
        direct = ((a1 - a0) * (b1 - b0) <= DIRECT) | (bit < 0)
        if direct.any():
            a, width, b, high = a0[direct], (b1 - b0)[direct], b0[direct], a1[direct]
            count = (high - a) * width
            which = np.repeat(np.arange(len(a)), count)
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            left, right = a[which] + step // width[which], b[which] + step % width[which]
            close = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
            if _unite(label, left[close], right[close]):
                changes = np.cumsum(np.r_[0, label[1:] != label[:-1]])
        if direct.all():
            continue
        a0, a1, b0, b1, differing = pairs[:, ~direct]
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int32)]
        a_mid, b_mid = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        itself = a0 == b0
        same = [np.stack(x) for x in ((a0, a_mid, b0, b_mid, differing), (a_mid, a1, b_mid, b1, differing))]
        cross = [np.stack((a0, a_mid, b_mid, b1, differing + 1)), np.stack((a_mid, a1, b0, b_mid, differing + 1))[:, ~itself]]
        for children in (np.concatenate(cross, axis=1), np.concatenate(same, axis=1)):
            a0, a1, b0, b1, differing = children
            children = children[:, (a1 > a0) & (b1 > b0) & (differing <= max_bits)]
            stack += [(bit - 1, children[:, i : i + PAIRS_AT_A_TIME]) for i in range(0, children.shape[1], PAIRS_AT_A_TIME)]
    return label


def _part_tries(fingerprints: DataFrame, max_bits: int, group_limit: int) -> DataFrame:
    """``trie, fingerprint``: one row for each of ``max_bits + 1`` parts of a fingerprint.

    Tries of more than ``group_limit`` fingerprints are cut into chunks by a hash, and every pair
    of chunks becomes a trie of its own, so that no task takes a large group whole.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    parts = F.array(*[
        F.struct(
            F.lit(i).alias("part"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(-1 if high - low == BITS else (1 << (high - low)) - 1)).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ])
    members = fingerprints.select("fingerprint", F.inline(parts))
    large = (
        members.groupBy("part", "bits").agg(F.count("*").alias("size")).where(F.col("size") > group_limit)
        .select("part", "bits", F.ceil(F.col("size") / group_limit * 2).cast("int").alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.struct(F.least(chunk, other).alias("one"), F.greatest(chunk, other).alias("other")),
    )
    whole = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other")))
    return members.join(large, ["part", "bits"], "left").select(
        "part", "bits", "fingerprint", F.inline(F.when(F.col("chunks").isNull(), whole).otherwise(partners))
    ).select(F.xxhash64("part", "bits", "one", "other").alias("trie"), "fingerprint")


def fingerprint_links(fingerprints: DataFrame, max_bits: int, group_limit: int = 1_000_000) -> DataFrame:
    """``a, b``: pairs of distinct fingerprints that connect all that differ in few enough bits."""

    def links(batches: list[pd.DataFrame]) -> pd.DataFrame:
        tries, values = (np.concatenate([b[name].to_numpy() for b in batches]) for name in ("trie", "fingerprint"))
        values = values.view(np.uint64)
        order = np.lexsort((values, tries))
        tries, values = tries[order], values[order]
        label = trie_links(tries, values, max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[label[linked]].view(np.int64)})

    def join_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Tries arrive one after the other; the last of a batch waits for the rest of it."""
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = batch["trie"].iloc[-1]
            if waiting and waiting[0]["trie"].iloc[0] == last:
                waiting.append(batch)
                continue
            is_last = batch["trie"] == last
            yield links([*waiting, batch[~is_last]])
            waiting = [batch[is_last]]
        if waiting:
            yield links(waiting)

    tries = _part_tries(fingerprints, max_bits, group_limit).repartition("trie").sortWithinPartitions("trie")
    return tries.mapInPandas(join_tries, "a long, b long")


def _with_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component_id``, the smallest id in a row's component, to rows with ``doc_id, fingerprint``."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(fingerprint_links(distinct.select("fingerprint"), max_bits), "fingerprint-links")
    members = components(links).select(F.col("node").alias("fingerprint"), "component")
    known = distinct.join(members, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(known.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the row's own included.
    Texts of fewer than ``shingle_words`` words are one shingle; NULL and empty texts have the
    fingerprint 0, which links like any other. Repeated rows keep one result row each. Rows without
    an id take part; a component of such rows only has no ``component_id``.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"))
    return _with_components(stored(prints, "fingerprints"), max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the row with the smallest id
    stays, or one without an id if none has any. Of repeated rows one stays."""
    place = F.monotonically_increasing_id().alias("place")
    rows = packed(docs, doc_id="doc_id", text="text").select("document", "doc_id", "text", place)
    rows = stored(rows.select("document", "doc_id", "place", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "documents")
    found = _with_components(rows.select("doc_id", "place", "fingerprint"), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place"))["place"]
    return unpacked(rows.join(found.groupBy("component").agg(first.alias("place")), "place", "left_semi"))
