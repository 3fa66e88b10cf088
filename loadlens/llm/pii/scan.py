"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF scans the full text for
values they miss: national phone numbers, obfuscated addresses and values that run together.

Null text is treated as empty and contains no PII. Rows are processed independently, so duplicate rows get
identical results and empty input produces empty output. Other columns pass through, including nulls.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadlens.llm.common.batches import sanitize_utf8, with_computed_columns
from loadlens.llm.common.spans import Span, exclude_overlapping
from loadlens.llm.pii.examples import sample_annotated_examples, build_corpus_examples
from loadlens.llm.pii.patterns import PREFILTER_PATTERN, validate_spans, pattern_spans
from loadlens.llm.pii.tagger import Tagger, train_tagger

_FINDINGS = "personal_data array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def fit_tagger(
    docs: DataFrame, labelled_df: DataFrame | None = None, max_documents: int = 2000
) -> Tagger:
    """Train a PII tagger for the corpus on at most ``max_documents`` rows from each DataFrame.

    ``labelled_df`` adds optional annotated texts, which may include new PII kinds; see `sample_annotated_examples`.
    """
    examples = build_corpus_examples(docs, max_documents)
    if labelled_df is not None:
        examples += sample_annotated_examples(labelled_df, max_documents)
    return train_tagger(examples)


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: each span's kind, start and end, and whether a regex matched it.

    Spans from different patterns may overlap. Tagger spans never overlap regex spans or each other.
    """
    return with_computed_columns(
        docs, sanitize_utf8(), partial(_detect_spans, tagger=tagger), _FINDINGS
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``."""
    return with_computed_columns(
        docs, sanitize_utf8(), partial(_redact_texts, tagger=tagger), "text string"
    )


def _scan(texts: pa.Array, tagger: Tagger) -> list[tuple[str, list[Span], list[Span]]]:
    """Return each text with its regex spans and the additional spans found by the tagger."""
    strings = texts.to_pylist()
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    results = []
    for text, passes_prefilter, predicted_spans in zip(
        strings, prefilter_mask, tagger.tag(strings), strict=True
    ):
        regex_spans = pattern_spans(text) if passes_prefilter else []
        tagger_spans = exclude_overlapping(
            validate_spans(text, predicted_spans), regex_spans
        )
        results.append((text, regex_spans, tagger_spans))
    return results


def _detect_spans(texts: pa.Array, tagger: Tagger) -> tuple[list]:
    return (
        [
            [(*span, True) for span in regex_spans]
            + [(*span, False) for span in tagger_spans]
            for _, regex_spans, tagger_spans in _scan(texts, tagger)
        ],
    )


def _redact_texts(texts: pa.Array, tagger: Tagger) -> tuple[list]:
    return (
        [
            _redact_spans(text, matches + predictions)
            for text, matches, predictions in _scan(texts, tagger)
        ],
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
