"""BPE segmentation by backtracking instead of merging the full text (van Antwerpen and Neubeck, 2024).

A sequence of pieces is the BPE encoding of its text if and only if the same holds for each adjacent
pair. The text is therefore segmented left to right, taking the longest piece that is compatible with
its predecessor. Only one such sequence reaches any position, so a position that has failed is marked
and never revisited, which keeps the search linear.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17


class Segmenter:
    """Splits texts into vocabulary pieces. Pieces with higher scores are merged first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._shorter = {piece: self._longest_prefix(piece) for piece in scores}
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. An out-of-vocabulary character becomes its own piece."""
        longest_matches = [*text, ""]
        for last_index, piece in self._automaton.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces = [""]
        position = 0
        candidate = longest_matches[0]
        while candidate:
            end = position + len(candidate)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                pieces[-1], candidate
            ):
                pieces.append(candidate)
                position, candidate = end, longest_matches[end]
                continue
            while len(candidate) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                candidate = pieces.pop()
                position -= len(candidate)
            candidate = self._shorter[candidate]
        return pieces[1:]

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether re-encoding ``left + right`` (highest score, then leftmost) yields the same pieces."""
        parts = list(left + right)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])
