"""Counting the pieces a SentencePiece model gives a text, without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass; from these the best
segmentation of each prefix follows, of which only score, last piece and piece count are kept.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.pieces import EMPTY, pieces_of

#: How many words a Python worker remembers the count of, and how long these are at most. Texts without
#: spaces are single words of any length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 32


class PieceCounter:
    def __init__(self, model: bytes):
        self.pieces = pieces_of(model)
        self._automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.ids.items():
            self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self._longest = max(map(len, self.pieces.ids), default=1)
        self._of_short_word = lru_cache(REMEMBERED_WORDS)(self._count_word)

    def _count_word(self, word: str) -> int:
        # Only prefixes that a piece can still reach back to are kept.
        prefixes = deque([EMPTY], maxlen=self._longest)
        matches = self._automaton.iter(word)
        none = (len(word), None)
        end, match = next(matches, none)
        for at, character in enumerate(word):
            found = []
            while end == at:
                found.append(match)
                end, match = next(matches, none)
            self.pieces.extend(prefixes, character, found)
        return prefixes[-1][-1]

    def _of_word(self, word: str) -> int:
        return self._of_short_word(word) if len(word) <= REMEMBERED_LENGTH else self._count_word(word)

    def count(self, text: str | None) -> int:
        return sum(map(self._of_word, self.pieces.words(text)))


@lru_cache(maxsize=2)
def counter_of(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``: the length of the text's encoding by
    ``model``, a serialized SentencePiece model. NULL and empty texts have no tokens. Repeated rows
    are counted one by one, and rows without an id keep their NULL."""

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of(model)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return docs.select("doc_id", n_tokens("text").alias("n_tokens"))
