"""Detect credentials in text.

Regex patterns match assignments, access keys and long hexadecimal strings. Other values that appear
in a credential context are scored by `guesses`: a high-entropy value is probably a real secret,
while words, dates and placeholders are not worth reporting.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from loadlens.llm.common.batches import (
    Batches,
    TokenizedTexts,
    slice_batches,
    map_batches,
    sanitize_utf8,
    with_computed_columns,
)
from loadlens.llm.common.frames import stored
from loadlens.llm.common.spans import Span, exclude_overlapping
from loadlens.llm.secrets.guesses import EntropyEstimator
from loadlens.sources.folders import scratch_folder

KINDS = ("assign", "access", "hex", "credential")
MIN_ASSIGNED_LENGTH = 8

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

_NAME = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private)[_-]?key"
_VALUE = r"""[^\s"'<>,;]*[^\s"'<>,;.)]"""
_CONTEXT = re.compile(
    rf"""
      (?:{_NAME}) (?:[_-]\w{{1,24}})? ["']? [ \t]*+ (?::=|=>|[:=]) [ \t]*+
          (?: "([^"\n]++)" | '([^'\n]++)' | ({_VALUE}) )
    | (?:{_NAME}) [ ](?:is|was):?[ ] ["']? (?=[a-z]*+[0-9!@#$%^&*_+]) ({_VALUE})
    | (?:--(?:{_NAME}) | authorization:[ ](?:bearer|basic)) [ ] ({_VALUE})
    | ://[^\s:/@]++ : ([^\s/@]++) @
    """,
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
# Variables, template fields and function calls reference a credential without exposing its value.
_INDIRECT_REFERENCE = re.compile(r"\$[{(]|\$[A-Z_]+$|\{\{|%\(|[A-Za-z_.]+[(\[]")
# Every match of a detection pattern above contains a match of this one, which Arrow finds much faster.
_PREFILTER_PATTERN = f"(?i:{_NAME}|authorization:)|://|AKIA|[0-9a-f]{{32}}"

_FINDINGS_SCHEMA = """
    secrets array<struct<kind: string, start: int, end: int, by_pattern: boolean, bits: double>>"""
_SLICES_PER_AGGREGATION = 16


def find_common_words(docs: DataFrame, count: int = 30_000) -> list[str]:
    """Return up to ``count`` lowercased corpus words of 3 to 20 letters, most frequent first.

    Words tied at the cutoff are all excluded if they would exceed the limit. The frequency cutoff is
    computed first because a plain top-k query would fetch ``count`` words from each task.
    """
    partial_counts_df = map_batches(
        docs.select(sanitize_utf8()), _count_words, "word string, uses bigint"
    )
    with scratch_folder(docs.sparkSession) as folder:
        word_counts_df = stored(
            partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), folder
        )
        histogram = (
            word_counts_df.groupBy("uses").count().orderBy(desc("uses")).take(count + 1)
        )
        running_totals = accumulate(n_words for _, n_words in histogram)
        cutoff = next(
            (
                bucket.uses
                for bucket, total in zip(histogram, running_totals, strict=True)
                if total > count
            ),
            0,
        )
        rows = word_counts_df.filter(col("uses") > cutoff).collect()
    return [row.word for row in sorted(rows, key=lambda row: (-row.uses, row.word))]


def with_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_bits: float = 24.0
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end, by_pattern, bits) findings.

    Pattern matches are always reported, and spans of different kinds may overlap. A value in a
    credential context is reported as kind "credential" if no pattern match covers it and its
    entropy, estimated with ``words`` in the dictionary, is at least ``min_bits``.

    Null text is treated as empty and has no secrets. Rows are scanned independently and without
    truncation, so duplicate rows get identical results and empty input produces empty output.
    """
    scan = partial(_detect_spans, words=tuple(words), min_bits=min_bits)
    return with_computed_columns(docs, sanitize_utf8(), scan, _FINDINGS_SCHEMA)


def find_secrets(
    text: str, estimator: EntropyEstimator, min_bits: float
) -> list[tuple]:
    """Return the secrets in ``text`` as (kind, start, end, by_pattern, bits), sorted by start, then kind."""
    pattern_matches = dict(_find_pattern_matches(text))
    findings = [
        (*span, True, estimator.bits(value)) for span, value in pattern_matches.items()
    ]
    candidates_by_end = {
        match.end(match.lastindex): match[match.lastindex]
        for match in _CONTEXT.finditer(text)
    }
    # Patterns stop at the first unsupported character, so a value is covered only if its last character is.
    end_spans = [Span("credential", end - 1, end) for end in candidates_by_end]
    for kind, _, end in exclude_overlapping(end_spans, pattern_matches):
        value = candidates_by_end[end]
        if (
            not _INDIRECT_REFERENCE.match(value)
            and (bits := estimator.bits(value)) >= min_bits
        ):
            findings.append((kind, end - len(value), end, False, bits))
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def _find_pattern_matches(text: str) -> Iterator[tuple[Span, str]]:
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span()), match[1]
    for kind, pattern in _KEY_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span()), match[0]


@lru_cache(1)
def _get_estimator(words: tuple[str, ...]) -> EntropyEstimator:
    return EntropyEstimator(words)


def _detect_spans(
    texts: pa.Array, words: tuple[str, ...], min_bits: float
) -> tuple[list]:
    estimator = _get_estimator(words)
    findings = [[] for _ in range(len(texts))]
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        findings[row_index] = find_secrets(
            texts[row_index].as_py(), estimator, min_bits
        )
    return (findings,)


def _count_words(batches: Batches) -> Batches:
    tables = (_count_slice_words(batch.columns[0]) for batch in slice_batches(batches))
    while chunk := list(islice(tables, _SLICES_PER_AGGREGATION)):
        totals = (
            pa.concat_tables(chunk)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        totals = totals.filter(pc.match_substring_regex(totals["word"], r"^\pL{3,20}$"))
        yield from totals.rename_columns({"uses_sum": "uses"}).to_batches()


def _count_slice_words(texts: pa.Array) -> pa.Table:
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))
    return pa.table(
        {
            "word": pc.ascii_trim(tokenized.vocabulary, string.punctuation),
            "uses": counts,
        }
    )
