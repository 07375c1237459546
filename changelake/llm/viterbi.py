"""Streaming Viterbi segmentation of text into vocabulary pieces.

The best path to each position is stored as a backpointer: its last piece. No piece is longer than
``longest``, so the final path passes through one of the last ``longest`` positions. Everything before
the point where those paths converge is final, so it is emitted and dropped from the buffer.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

from changelake.llm.memory import BoundedCache

_CACHED_STEPS, _CACHED_PAIRS = 2**17, 2**18


class Lattice:
    """Lattice of the candidate pieces ending at each text position. A single character is always a candidate."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        prefixes = {piece[:end] for piece in scores for end in range(len(piece))} | {""}
        self._steps = BoundedCache(
            partial(_advance_prefix_state, scores, prefixes), _CACHED_STEPS
        )

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, each shortly after it becomes final."""
        transitions = self._steps
        select_piece = self._choose
        # The window starts at the last committed boundary.
        pieces, path_scores = [""], [0.0]
        prefix, flush_threshold = "", 2 * self.longest
        for character in characters:
            prefix, candidates = transitions[prefix + character]
            pieces.append(select_piece(candidates, pieces, path_scores))
            if len(pieces) > flush_threshold:
                boundary = self._meeting_point(pieces)
                yield from _path(pieces, boundary)
                del pieces[:boundary], path_scores[:boundary]
                flush_threshold = len(pieces) + max(self.longest, len(pieces) // 2)
        yield from _path(pieces, len(pieces) - 1)

    def _choose(
        self, candidates: tuple[str, ...], pieces: list[str], path_scores: list[float]
    ) -> str:
        """Select the next position's backpointer from the pieces that end there, given longest first."""
        raise NotImplementedError

    def _meeting_point(self, pieces: list[str]) -> int:
        """Return the last position shared by all surviving paths."""
        heads = set(range(len(pieces) - self.longest, len(pieces)))
        while len(heads) > 1:
            head = max(heads)
            heads.remove(head)
            heads.add(head - len(pieces[head]))
        return heads.pop()


class UnigramLattice(Lattice):
    """Unigram lattice: scores are log probabilities, and the best path maximizes their sum."""

    _UNKNOWN_PENALTY = 10

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown_score = min(scores.values(), default=0) - self._UNKNOWN_PENALTY

    def _choose(
        self, candidates: tuple[str, ...], pieces: list[str], path_scores: list[float]
    ) -> str:
        candidate_scores = [
            path_scores[-len(piece)] + self.scores.get(piece, self._unknown_score)
            for piece in candidates
        ]
        path_scores.append(max(candidate_scores))
        return candidates[candidate_scores.index(path_scores[-1])]


class MergeLattice(Lattice):
    """Byte-pair encoding (BPE) lattice: scores are merge priorities, and the best path is the BPE segmentation.

    A sequence of pieces is that path if and only if every adjacent pair is stable under merging. A
    transition is therefore either zero-cost or invalid, and only one path reaches each position.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._allowed = BoundedCache(
            partial(_is_stable_under_merges, scores), _CACHED_PAIRS
        )

    def _choose(
        self, candidates: tuple[str, ...], pieces: list[str], path_scores: list[float]
    ) -> str:
        for piece in candidates:
            if len(piece) == 1 or self._allowed[pieces[-len(piece)], piece]:
                return piece


def _advance_prefix_state(
    scores: Mapping[str, float], prefixes: set[str], recent: str
) -> tuple[str, tuple[str, ...]]:
    """Return the longest suffix of ``recent`` that is a proper prefix of a piece, and the suffixes that are pieces."""
    suffixes = [recent[start:] for start in range(len(recent) + 1)]
    prefix = next(suffix for suffix in suffixes if suffix in prefixes)
    return prefix, tuple(
        sys.intern(suffix)
        for suffix in suffixes
        if suffix in scores or len(suffix) == 1
    )


def _is_stable_under_merges(scores: Mapping[str, float], pair: tuple[str, str]) -> bool:
    symbols = list("".join(pair))
    while len(symbols) > 1:
        priorities = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        if (max_priority := max(priorities)) == -math.inf:
            break
        index = priorities.index(max_priority)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols == [piece for piece in pair if piece]


def _path(pieces: list[str], end: int) -> list[str]:
    """Backtrack from ``end`` to the start of the window and return the pieces in text order."""
    path = []
    while end:
        path.append(pieces[end])
        end -= len(pieces[end])
    return path[::-1]
