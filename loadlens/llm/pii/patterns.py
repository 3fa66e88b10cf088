"""Regex detection of PII in standard formats, and validation of tagger predictions for other formats."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator, Sequence

from loadlens.llm.common.spans import Span

KINDS = ("email", "ip", "card", "phone")

# Every PII pattern requires at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# The optional domain and the lookbehind avoid rescanning failed matches, which keeps matching linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The maximum email address length is an upper bound for every PII kind.
_MAX_VALUE_LENGTH = 320
_OBFUSCATED_EMAIL = re.compile(
    r"\S+ ?(@|[\[(]at[\])]| at ) ?[\w-]+(( ?[\[(]dot[\])] ?| dot |\.)[\w-]+)+"
)

# Separators allowed between digit groups within a single number.
_DIGIT_SEPARATOR = re.compile(r"[ ().-]{0,2}")


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    matches = {
        "email": [m for m in _EMAIL.finditer(text) if m[1]] if "@" in text else [],
        "ip": [m for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))],
        "card": [m for m in _CARD.finditer(text) if _is_card(m[0], shortest=16)],
        "phone": [m for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15],
    }
    return [Span(kind, *match.span()) for kind in KINDS for match in matches[kind]]


def validate_span(text: str, predicted_span: Span) -> list[Span]:
    """Return the trimmed span if it is valid, two spans if it contains adjacent values, or an empty list."""
    span = _trim_span(text, predicted_span)
    if _is_plausible(text, span):
        return [span]
    for split_pos in (
        span.start + space.start()
        for space in re.finditer(" ", text[span.start : span.end])
    ):
        parts = [
            _match_any_kind(text, span.start, split_pos),
            _match_any_kind(text, split_pos + 1, span.end),
        ]
        if all(parts):
            return parts
    return []


def validate_spans(text: str, predicted_spans: Sequence[Span]) -> Iterator[Span]:
    """Apply `validate_span` to each span in order, retrying adjacent invalid spans as one merged span."""
    prev_invalid = None
    for span in predicted_spans:
        valid_spans = validate_span(text, span)
        if (
            not valid_spans
            and prev_invalid
            and _DIGIT_SEPARATOR.fullmatch(text, prev_invalid.end, span.start)
        ):
            valid_spans = validate_span(
                text, Span(prev_invalid.kind, prev_invalid.start, span.end)
            )
        prev_invalid = None if valid_spans else span
        yield from valid_spans


def _match_any_kind(text: str, start: int, end: int) -> Span | None:
    spans = (
        _trim_span(text, Span(kind, start, end))
        for kind in KINDS
        if end - start <= _MAX_VALUE_LENGTH
    )
    return next((span for span in spans if _is_plausible(text, span)), None)


def _trim_span(text: str, span: Span) -> Span:
    """Strip surrounding punctuation from a span, including a leading parenthesis only if the value closes it."""
    kind, start, end = span
    value = text[start:end].lstrip(" \"'<(:")
    start = end - len(value)
    value = value.rstrip(" \"'>).,;")
    if ")" in value.partition("(")[0] and text[start - 1 : start] == "(":
        return Span(kind, start - 1, start + len(value))
    return Span(kind, start, start + len(value))


def _is_plausible(text: str, span: Span) -> bool:
    """Check that a span does not split a word and fits its kind's format. Unknown kinds accept any format."""
    _, start, end = span
    if any(
        0 < boundary < len(text) and text[boundary - 1 : boundary + 1].isalnum()
        for boundary in (start, end)
    ):
        return False
    value = text[start:end]
    match span.kind:
        case "email":
            return len(value) <= _MAX_VALUE_LENGTH and bool(
                _OBFUSCATED_EMAIL.fullmatch(value.lower())
            )
        case "ip":
            return _is_ip_address(value.replace("[.]", "."))
        case "card":
            return _is_card(value, shortest=13)
        case "phone":
            return 9 <= len(_digits(value)) <= 15 and not any(map(str.isalpha, value))
    return bool(value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero when the check digit is valid."""
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card(value: str, shortest: int) -> bool:
    digits = _digits(value)
    return shortest <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
