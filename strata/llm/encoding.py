"""Encoding texts with a SentencePiece model, and decoding them again.

The distinct words of a group of texts are sorted, which lays them out as a trie in depth-first
order: each word shares a prefix with the one before it. The best segmentations of that prefix are
kept, and only the characters after it are worked out.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.llm.pieces import EMPTY, UNKNOWN, Pieces, Prefix, pieces_of

#: Bytes of text whose words are encoded together.
GROUP_BYTES = 2_000_000


def _ids(pieces: Pieces, word: str, prefixes: list[Prefix]) -> bytes:
    """Follow the last pieces back from the end of ``word``; ids as packed 32-bit integers."""
    found, end = [], len(word)
    while end:
        _, piece, length, _ = prefixes[end]
        if piece != UNKNOWN:
            found.append(piece)
        elif pieces.byte_ids:
            found += [pieces.byte_ids[b] for b in reversed(word[end - 1].encode("utf-8", "replace"))]
        elif end == 1 or prefixes[end - 1][1] != UNKNOWN:
            found.append(pieces.unknown_id)
        end -= length
    found.reverse()
    return array("i", found).tobytes()


def encode_words(pieces: Pieces, numbers: dict[str, int]) -> list[bytes]:
    """The packed piece ids of distinct words, each at the word's number (0, 1, 2, ...)."""
    encoded = [b""] * len(numbers)
    before, prefixes, beginnings = "", [EMPTY], [""]
    for word in sorted(numbers):
        shared = 0
        for a, b in zip(before, word, strict=False):
            if a != b:
                break
            shared += 1
        del prefixes[shared + 1 :], beginnings[shared + 1 :]
        for character in word[shared:]:
            beginning, matches = pieces.advance(beginnings[-1], character)
            beginnings.append(beginning)
            pieces.extend(prefixes, character, matches)
        encoded[numbers[word]] = _ids(pieces, word, prefixes)
        before = word
    return encoded


def encode(pieces: Pieces, texts: Iterable[str | None]) -> list[np.ndarray]:
    """The ids of every text. While the words are worked out, texts are kept as word numbers only."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    split = [array("i", map(numbers.__getitem__, pieces.words(text))) for text in texts]
    encoded = encode_words(pieces, numbers)
    return [np.frombuffer(b"".join(map(encoded.__getitem__, words)), np.int32) for words in split]


def decode(pieces: Pieces, ids: Iterable[int]) -> str:
    """What ``decoded`` gives, for ids that are at hand in Python."""
    text = b"".join(map(pieces.surface.__getitem__, ids)).decode("utf-8", "replace")
    return text.removeprefix(" ") if pieces.drops_first_space else text


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Successive rows of a batch with about ``GROUP_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return (batch.slice(low, high - low) for low, high in pairwise(bounds) if high > low)


def _encoded(docs: DataFrame, model: bytes, with_decoded: bool) -> DataFrame:
    """Results leave Python a group at a time, so a worker holds one batch of texts and one group's ids."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for group in chain.from_iterable(map(_groups, batches)):
            ids = encode(pieces, (text.as_py() for text in group.column("text")))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns = {"doc_id": group.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))}
            if with_decoded:
                columns["decoded"] = pa.array((decode(pieces, x) for x in ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = StructType([docs.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    rows = docs.select("doc_id", "text").mapInArrow(encode_batches, schema.add("decoded", "string") if with_decoded else schema)
    return rows.select("doc_id", "ids", F.size("ids").alias("n_tokens"), *["decoded"] * with_decoded)


def decoded(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for: the encoded text after the model's normalization, with
    its space mark read as a space. Bytes that are not UTF-8 become replacement characters, and NULL
    gives NULL. The bytes of all pieces are a constant of the expression, written in hexadecimal."""
    pieces = pieces_of(model)
    surfaces = F.split(F.lit(" ".join(surface.hex() for surface in pieces.surface)), " ")
    text = F.make_valid_utf8(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(surfaces, i)), "")).cast("string"))
    return F.regexp_replace(text, "^ ", "") if pieces.drops_first_space else text


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every row of ``docs``, repeated rows and rows without an
    id included. NULL and empty texts have no ids."""
    return _encoded(docs, model, with_decoded=False)


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """As ``encode_documents``, with the text that the ids decode to as ``decoded``. Both come from one
    pass in Python, so the ids needn't be taken apart again."""
    return _encoded(docs, model, with_decoded=True)
