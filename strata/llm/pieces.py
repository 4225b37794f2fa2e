"""SentencePiece vocabularies: the best segmentation of a word, found prefix by prefix.

The best segmentation of a word's first ``n`` characters follows from those of its shorter
prefixes and the pieces that end there. What "best" means depends on the model:

- In a unigram model the sum of the piece scores decides; on equal sums the longer last piece wins.
- A BPE model builds pieces by merges, best score first and leftmost on equal scores. Sums of its
  scores mean nothing. Its segmentation is the one in which no merge joins across a boundary, and
  of the pieces that end at a position exactly one continues such a segmentation.
"""

from __future__ import annotations

import re
from collections.abc import MutableSequence, Sequence
from functools import lru_cache

from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

SPACE = "▁"
UNKNOWN = -1
#: How much less than the least score a unigram model gives a character it lacks.
UNKNOWN_PENALTY = 10.0


#: Best segmentation of a prefix: its score, last piece, that piece's length, and piece count.
Prefix = tuple[float, int | None, int, int]
EMPTY: Prefix = (0.0, None, 0, 0)
#: Pieces that end at a position, longest first, as ``(length, piece)``.
Matches = tuple[tuple[int, int], ...]
#: Neighbouring pieces whose merges a worker remembers.
REMEMBERED_PAIRS = 1 << 18


class Pieces:
    def __init__(self, model: bytes):
        spec = proto.ModelProto.FromString(model)
        kinds = proto.ModelProto.SentencePiece
        if any(p.type == kinds.USER_DEFINED for p in spec.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.is_bpe = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        if not self.is_bpe and spec.trainer_spec.model_type != proto.TrainerSpec.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        self._processor = SentencePieceProcessor(model_proto=model)
        self.scores = [p.score for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.unknown_id = self._processor.unk_id()
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self._unknown_score = min((self.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        self.drops_first_space = spec.normalizer_spec.add_dummy_prefix
        self.surface = [b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.surface[self.unknown_id] = spec.trainer_spec.unk_surface.encode()
        inner_space = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self._words = re.compile("(?s).+" if inner_space else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._by_id = {i: p for p, i in self.ids.items()}
        if self.is_bpe:
            self._find_halves()
        self._may_follow = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)
        self._by_beginning: dict[str, Matches | None] = {p[:cut]: None for p in self.ids for cut in range(1, len(p) + 1)}
        self._by_beginning[""] = ()

    def words(self, text: str | None) -> list[str]:
        """The text's words with their marked spaces; no piece crosses from one to the next."""
        return self._words.findall(self._processor.normalize(text or ""))

    def _find_halves(self) -> None:
        """For every BPE piece the two pieces whose merge makes it, None for a single character.
        Pieces that no merges lead to are left out of the vocabulary."""
        for piece in sorted(self.ids, key=lambda p: (len(p), p)):
            i = self.ids[piece]
            if len(piece) == 1:
                self._halves[i] = None
                continue
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left in self._halves and right in self._halves and self._stay_apart(left, right, but=i):
                    self._halves[i] = (left, right)
                    break
        self.ids = {p: i for p, i in self.ids.items() if i in self._halves}

    def _stay_apart(self, left: int, right: int, but: int | None = None) -> bool:
        """Whether merges build ``left`` and ``right`` side by side without joining across.

        Takes the merges apart again, last one first. While two pieces face each other at the
        boundary, they join if their merge comes before the next one that changes either.
        """
        names = self._by_id
        next_score, next_is_left = float("-inf"), False
        while True:
            across = self.ids.get(names[left] + names[right])
            if across is not None and across != but:
                score = self.scores[across]
                if score > next_score or (score == next_score and not next_is_left):
                    return False
            halves = self._halves[left], self._halves[right]
            if halves == (None, None):
                return True
            undo_left = halves[1] is None or (halves[0] is not None and self.scores[left] < self.scores[right])
            if undo_left:
                next_score, next_is_left, left = self.scores[left], True, halves[0][1]
            else:
                next_score, next_is_left, right = self.scores[right], False, halves[1][0]

    def advance(self, beginning: str, character: str) -> tuple[str, Matches]:
        """Read one more character of a word: the longest end of what was read that begins a piece, and
        the pieces that end there. ``beginning`` is what the step before returned, first ""."""
        known = self._by_beginning
        beginning += character
        while beginning not in known:
            beginning = beginning[1:]
        found = known[beginning]
        if found is None:
            shorter = self.advance(beginning[1:-1], beginning[-1])[1] if len(beginning) > 1 else ()
            piece = self.ids.get(beginning)
            found = known[beginning] = shorter if piece is None else ((len(beginning), piece), *shorter)
        return beginning, found

    def extend(self, prefixes: MutableSequence[Prefix], character: str, matches: Sequence[tuple[int, int]]) -> None:
        """Append the best segmentation of the prefix that ends with ``character``, given the pieces
        that end there, longest first."""
        best = None
        if self.is_bpe:
            for length, piece in matches:
                before = prefixes[-length]
                last = before[1]
                if last is None or last == UNKNOWN or self._may_follow(last, piece):
                    prefixes.append((0.0, piece, length, before[3] + 1))
                    return
        else:
            for length, piece in matches:
                before, _, _, count = prefixes[-length]
                score = before + self.scores[piece]
                if best is None or score > best[0]:
                    best = (score, piece, length, count + 1)
        if not matches or matches[-1][0] > 1:
            before, last, _, count = prefixes[-1]
            more = len(character.encode("utf-8", "replace")) if self.byte_ids else int(last != UNKNOWN)
            score = before + self._unknown_score
            if best is None or score > best[0]:
                best = (score, UNKNOWN, 1, count + more)
        prefixes.append(best)


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary of a serialized model, kept between the batches of a Python worker."""
    return Pieces(model)
