"""Text spans as half-open intervals of code point offsets."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple


class Span(NamedTuple):
    """A text span labelled with the kind of content it contains."""

    kind: str
    start: int
    end: int


def exclude_overlapping(
    spans: Iterable[Span], existing_spans: Iterable[Span]
) -> list[Span]:
    """Return the spans that do not overlap any of ``existing_spans``."""
    intervals = sorted((span.start, span.end) for span in existing_spans)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    return [
        span for span in spans if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
