"""Train a span tagger and apply it to texts of any length using overlapping windows."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadlens.errors import EmptyTrainingSetError
from loadlens.llm.common import chains
from loadlens.llm.common.learning import Adam
from loadlens.llm.common.spans import Span
from loadlens.llm.pii.network import Network

WINDOW = 320
OVERLAP = 48
BATCH_WINDOWS = 800

TRAINING_WINDOW = 64
TRAINING_BATCH = 48
LEARNING_RATE = 0.03

# BIO encoding: tag 0 is outside any span. Kind k uses 2k + 1 for begin and 2k + 2 for inside.
_OUTSIDE_TAG = 0
_FORBIDDEN_SCORE = -1e4

# Letters are lowercased. Digits, whitespace and non-ASCII characters each collapse to a single symbol.
_BLANK = ord(" ")
_SYMBOLS = np.array(
    [
        ord("0" if c.isdigit() else " " if c.isspace() else c.lower())
        for c in map(chr, range(129))
    ],
    np.uint8,
)


class Example(NamedTuple):
    """A training text with all of its labelled spans."""

    text: str
    spans: Sequence[Span]


class _CandidateSpan(NamedTuple):
    """A span decoded from one window, with its score relative to the outside tag."""

    span: Span
    gain: float
    cut_before: bool
    cut_after: bool


@dataclass(frozen=True)
class Tagger:
    """A trained network and the span kinds it predicts."""

    kinds: tuple[str, ...]
    network: Network

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict non-overlapping spans for each text, ordered by position."""
        symbols = [_encode_text(text) for text in texts]
        window_positions = [
            (row, offset)
            for row, text in enumerate(texts)
            for offset in range(
                0, max(len(text) - OVERLAP, bool(text)), WINDOW - OVERLAP
            )
        ]
        candidates = defaultdict(list)
        for batch_start in range(0, len(window_positions), BATCH_WINDOWS):
            batch = window_positions[batch_start : batch_start + BATCH_WINDOWS]
            windows = [symbols[row][offset : offset + WINDOW] for row, offset in batch]
            for index, (kind, start, end), gain in self._decode(windows):
                row, offset = batch[index]
                span = Span(kind, offset + start, offset + end)
                cut_after = end == WINDOW and span.end < len(texts[row])
                candidates[row].append(
                    _CandidateSpan(span, gain, start == 0 < offset, cut_after)
                )
        return [_resolve_overlaps(candidates.get(row, [])) for row in range(len(texts))]

    def _decode(
        self, windows: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, Span, float]]:
        """Yield (window index, span, gain) for every span on each window's Viterbi path."""
        lengths = np.array([len(window) for window in windows])
        padded = np.full((len(windows), WINDOW), _BLANK, np.uint8)
        padded[np.arange(WINDOW) < lengths[:, None]] = np.concatenate(windows)
        # Shift scores so the all-outside path scores 0; only higher-scoring paths need backtracking.
        output = self.network.output - self.network.output[:, [_OUTSIDE_TAG]]
        gains = self.network._replace(output=output).emissions(
            np.ascontiguousarray(padded.T)
        )
        transitions = (
            self.network.transitions
            - self.network.transitions[_OUTSIDE_TAG, _OUTSIDE_TAG]
        )
        lattice = chains.viterbi_forward(gains, transitions)
        positive_indices = np.flatnonzero(
            lattice[lengths - 1, :, np.arange(len(windows))].max(axis=1) > 0
        )
        paths = chains.viterbi_backtrack(
            lattice.take(positive_indices, axis=2),
            transitions,
            lengths[positive_indices],
        )
        for index, tags in zip(positive_indices.tolist(), paths.T, strict=True):
            for span in self._spans(tags[: lengths[index]]):
                steps = np.arange(span.start, span.end)
                yield index, span, float(
                    gains[steps, tags[steps], index].clip(min=1e-3).sum()
                )

    def _spans(self, tags: np.ndarray) -> Iterator[Span]:
        is_inside = (tags != _OUTSIDE_TAG) & (tags % 2 == 0)
        is_inside[0] = False
        boundaries = np.append(np.flatnonzero(~is_inside), len(tags))
        for segment in np.flatnonzero(tags[boundaries[:-1]] != _OUTSIDE_TAG):
            start, end = boundaries[segment : segment + 2].tolist()
            yield Span(self.kinds[(tags[start] - 1) // 2], start, end)


def train_tagger(
    examples: Sequence[Example], steps: int = 600, seed: int = 0
) -> Tagger:
    """Fit a tagger by maximum likelihood on windows from the examples, oversampling those that contain a span."""
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    if not kinds:
        raise EmptyTrainingSetError(["text", "spans"])
    padding = Example(" " * TRAINING_WINDOW, [])
    examples = [padding, *examples, padding]
    symbols = _encode_text("".join(example.text + " " for example in examples))
    tags = np.concatenate([_encode_tags(example, kinds) for example in examples])
    tagged_positions = np.flatnonzero(tags)
    symbols, tags = (
        sliding_window_view(values, TRAINING_WINDOW) for values in (symbols, tags)
    )

    rng = np.random.default_rng(seed)
    network = Network.random(len(_SYMBOLS), 2 * len(kinds) + 1, rng)
    for inside_tag in range(2, len(network.transitions), 2):
        network.transitions[:, inside_tag] = _FORBIDDEN_SCORE
        network.transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    optimiser = Adam(network)
    for step in range(steps):
        starts = rng.choice(tagged_positions, TRAINING_BATCH) - TRAINING_WINDOW // 2
        starts[::2] = rng.integers(len(symbols), size=len(starts[::2]))
        gradients = network.gradients(symbols[starts].T, tags[starts].T)
        # Scale gradients to unit norm so an occasional large gradient cannot destabilise training.
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients)) + 1e-6
        learning_rate = LEARNING_RATE * min((step + 1) / 20, 1 - step / steps)
        optimiser.step([grad / grad_norm for grad in gradients], learning_rate)
    return Tagger(kinds, network)


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOLS.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _encode_tags(example: Example, kinds: Sequence[str]) -> np.ndarray:
    tags = np.full(len(example.text) + 1, _OUTSIDE_TAG, np.int16)
    for kind, start, end in example.spans:
        if not tags[start:end].any():
            tags[start:end] = 2 * kinds.index(kind) + 2
            tags[start] -= 1
    return tags


def _resolve_overlaps(candidates: list[_CandidateSpan]) -> list[Span]:
    """Select the non-overlapping spans with the highest total gain using weighted interval scheduling."""
    merged = sorted(
        _merge_partial_spans(candidates), key=lambda candidate: candidate.span.end
    )
    ends = [candidate.span.end for candidate in merged]
    predecessors = [bisect_right(ends, candidate.span.start) for candidate in merged]
    best_gains = [0.0]
    for candidate, predecessor in zip(merged, predecessors, strict=True):
        best_gains.append(max(best_gains[-1], best_gains[predecessor] + candidate.gain))
    selected, n_remaining = [], len(merged)
    while n_remaining:
        if best_gains[n_remaining] > best_gains[n_remaining - 1]:
            selected.append(merged[n_remaining - 1].span)
            n_remaining = predecessors[n_remaining - 1]
        else:
            n_remaining -= 1
    return selected[::-1]


def _merge_partial_spans(candidates: list[_CandidateSpan]) -> Iterator[_CandidateSpan]:
    """Yield complete candidates, merging partial spans that were truncated at window boundaries."""
    pending = None
    for candidate in candidates:
        span = candidate.span
        if candidate.cut_before:
            if (
                not pending
                or pending.span.kind != span.kind
                or pending.span.end <= span.start
            ):
                continue
            span = span._replace(start=min(span.start, pending.span.start))
            candidate = candidate._replace(
                span=span, gain=max(candidate.gain, pending.gain)
            )
        if candidate.cut_after:
            pending = candidate
        elif not candidate.cut_before or span.end >= pending.span.end:
            yield candidate
