"""Estimate the guessing entropy of a value in bits (based on Wheeler, 2016).

An attacker tries words, dates, repeats and keyboard walks before brute force. A value's entropy is
that of its minimum-cost segmentation into such matches, found by dynamic programming.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from math import log2
from typing import NamedTuple

import ahocorasick

# Passwords and placeholders ranked ahead of all other dictionary words, most likely first.
COMMON_PASSWORDS = tuple("""
    password your key here api secret token my example test changeme 123456 qwerty admin letmein welcome
    default root guest none null true false insert enter todo dummy sample placeholder redacted hidden
    required optional string value user pass login iloveyou monkey dragon master
    """.split())
# QWERTY rows as (unshifted, shifted) pairs; each row is offset half a key further to the right.
KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
# Leetspeak characters mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

# Per-match penalty for the attacker's choice of pattern type.
MATCH_BITS = 1.0
SEPARATOR_BITS = 1.0
YEAR_RANGE_SIZE = 150

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_SYMBOL_ALPHABET_SIZE = 33

_YEAR = "(?:19[0-9]|20[0-4])[0-9]"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
_DATES = (
    (re.compile(f"(?=({_YEAR}))"), log2(YEAR_RANGE_SIZE)),
    (
        re.compile(f"(?=({_YEAR}[-./]?{_MONTH}[-./]?{_DAY}))"),
        log2(365 * YEAR_RANGE_SIZE),
    ),
    (
        re.compile(f"(?=({_DAY_AND_MONTH}[-./]?{_YEAR}))"),
        log2(2 * 365 * YEAR_RANGE_SIZE),
    ),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./]?[0-9][0-9]))"), log2(2 * 365 * 100)),
)
# Match the shortest (lazy) and longest (greedy) repeating unit at a position.
_REPEATS = (
    re.compile(r"(.{1,16}?)\1++", re.DOTALL),
    re.compile(r"(.{2,16})\1++", re.DOTALL),
)


class GuessMatch(NamedTuple):
    """A matched span of a value, with its pattern type and entropy in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class EntropyEstimator:
    """Estimate entropy using a ranked dictionary: `COMMON_PASSWORDS`, then ``words``, most frequent first."""

    def __init__(self, words: Sequence[str] = ()) -> None:
        self._words = ahocorasick.Automaton()
        for rank, word in enumerate(
            dict.fromkeys([*COMMON_PASSWORDS, *words]), start=1
        ):
            self._words.add_word(word, (len(word), log2(rank)))
        self._words.make_automaton()

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses, or 0 for an empty value."""
        return sum(match.bits for match in self.cheapest(value))

    def cheapest(self, value: str) -> list[GuessMatch]:
        """Return the minimum-cost segmentation of ``value``.

        Brute-force cost is additive, so the search only needs a state at the end of each match:
        ``savings[k]`` is the maximum saving over brute force from a non-overlapping subset of the
        first k matches.
        """
        brute_force = partial(_brute_force_match, value, _character_bits(value))
        matches = sorted(self.patterns(value), key=lambda match: match.end)
        ends = [match.end for match in matches]
        predecessors = [bisect_right(ends, match.start) for match in matches]
        savings = [0.0]
        for match, predecessor in zip(matches, predecessors, strict=True):
            savings.append(
                max(
                    savings[-1],
                    savings[predecessor]
                    + brute_force(match.start, match.end).bits
                    - match.bits,
                )
            )

        path, end, k = [], len(value), len(matches)
        while k:
            if savings[k] == savings[k - 1]:
                k -= 1
                continue
            match = matches[k - 1]
            path += [brute_force(match.end, end), match]
            end, k = match.start, predecessors[k - 1]
        return [
            match
            for match in reversed([*path, brute_force(0, end)])
            if match.start < match.end
        ]

    def patterns(self, value: str) -> Iterator[GuessMatch]:
        """Yield all dictionary, date, repeat and sequence matches in ``value``."""
        for match in chain(
            self._known_words(value),
            _match_dates(value),
            self._repeats(value),
            _match_sequences(value),
        ):
            yield match._replace(bits=match.bits + MATCH_BITS)

    def _known_words(self, value: str) -> Iterator[GuessMatch]:
        lowercased = value.translate(_LOWER)
        for variant in dict.fromkeys(
            (lowercased, lowercased.translate(_LEET_TRANSLATION))
        ):
            for last_index, (length, bits) in self._words.iter(variant):
                start = last_index + 1 - length
                end = last_index + 1
                original = value[start:end]
                word = variant[start:end]
                variation_bits = (
                    1
                    if original == word.upper() != word
                    else sum(map(str.__ne__, original, word))
                )
                yield GuessMatch("word", start, end, bits + variation_bits)

    def _repeats(self, value: str) -> Iterator[GuessMatch]:
        for match in chain.from_iterable(
            pattern.finditer(value) for pattern in _REPEATS
        ):
            yield GuessMatch(
                "repeat",
                *match.span(),
                self.bits(match[1]) + log2(len(match[0]) / len(match[1])),
            )


def _brute_force_match(
    value: str, character_bits: float, start: int, end: int
) -> GuessMatch:
    n_separators = sum(value.count(separator, start, end) for separator in "_-. ")
    return GuessMatch(
        "brute_force",
        start,
        end,
        n_separators * SEPARATOR_BITS + (end - start - n_separators) * character_bits,
    )


def _character_bits(value: str) -> float:
    """Return the brute-force entropy per character, based on the character classes in ``value``."""
    chars = set(value)
    cardinality = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(
        max(
            cardinality + _SYMBOL_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 1
        )
    )


def _match_dates(value: str) -> Iterator[GuessMatch]:
    for pattern, bits in _DATES:
        for match in pattern.finditer(value):
            yield GuessMatch(
                "date", *match.span(1), bits if match[1].isdigit() else bits + 2
            )


def _key_step(before: str, after: str) -> tuple[int, int] | None:
    if before not in _KEY_POSITIONS or after not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[after][0] - _KEY_POSITIONS[before][0],
        _KEY_POSITIONS[after][1] - _KEY_POSITIONS[before][1],
    )
    return step if step in _NEIGHBOUR_OFFSETS else None


def _alphabet_step(before: str, after: str) -> int | None:
    step = ord(after) - ord(before)
    return step if abs(step) == 1 else None


def _match_sequences(value: str) -> Iterator[GuessMatch]:
    """Yield keyboard walks and alphabet sequences, scored by possible starts, length and turns."""
    for step_fn in (_key_step, _alphabet_step):
        start = 0
        for is_sequence, run in groupby(map(step_fn, value, value[1:]), key=bool):
            steps = list(run)
            end = start + len(steps) + 1
            if is_sequence and len(steps) >= 2:
                turns = 1 + sum(
                    prev_step != step for prev_step, step in pairwise(steps)
                )
                bits = log2(len(_KEY_POSITIONS) * len(steps)) + turns * log2(
                    len(_NEIGHBOUR_OFFSETS)
                )
                yield GuessMatch("walk", start, end, bits)
            start = end - 1
