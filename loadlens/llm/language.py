"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword, and one logistic classifier over hashed character n-grams
predicts each bit. Loss-weighted decoding picks the language whose codeword has the lowest loss, with
each bit weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadlens.llm.common.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    sanitize_utf8,
    mix_bits,
    segment_sum,
    with_computed_columns,
)
from loadlens.llm.common.frames import bounded_sample, sample_excerpt
from loadlens.llm.common.learning import sigmoid

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
HASH_BITS = 17
PASSAGE_LENGTH = 800
# Train on snippets of this many words, so that the classifiers are also accurate on short texts.
SNIPPET_WORDS = (1, 2, 3, 5, 8, 13)
# Margins scale with the square root of the letter count up to this cap, about the longest snippet.
# A longer text that mixes languages evenly therefore stays ambiguous.
FULL_EVIDENCE_LETTERS = 64

_MAX_EXHAUSTIVE_LANGUAGES = 6
_BATCH_SNIPPETS = 512
_MIN_UPDATES = 60
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with a column per bit. ``code`` and ``trust`` have a row per language, ``weights`` per hash."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities. Lower weighted loss scores higher."""
        loss_if_one = np.logaddexp(0, -margins)
        loss_if_zero = np.logaddexp(0, margins)
        losses = (
            loss_if_one @ (self.trust * self.code).T
            + loss_if_zero @ (self.trust * ~self.code).T
        )
        # Two codewords differ in about half their bits, so their log-odds are twice the loss difference.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, max_per_language: int = 500) -> LanguageModel:
    """Train on ``text`` and ``lang``, using one passage from up to ``max_per_language`` rows per language.

    Rows with no language or no letters are ignored. If no rows remain, the model always predicts
    `UNDETERMINED`.
    """
    labelled = docs.select(col("lang").cast("string"), sanitize_utf8().alias("text"))
    sample = bounded_sample(labelled, max_per_language, "text", stratum="lang")
    passages = sample.select(
        "lang", sample_excerpt(col("text"), PASSAGE_LENGTH)
    ).collect()
    return train_language_model(sorted(map(tuple, passages)))


def with_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A text is ambiguous if the top two scores differ by less than ``min_lead``; ties are broken by
    language name. A text that is null or has no letters is `UNDETERMINED` and ambiguous, with score 0.
    Each row is scored independently on its full text. Empty input produces empty output.
    """
    predict = partial(_predict, model=model, min_lead=min_lead)
    return with_computed_columns(
        docs,
        sanitize_utf8(),
        predict,
        "lang_pred string, score double, ambiguous boolean",
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return well-separated codewords: an exhaustive code for few languages, else the best of several random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return (splits >> np.arange(n_languages)[:, None] & 1).astype(bool)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 == 0, math.ceil(10 * math.log2(n_languages))
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(20)), key=least_distance
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    mismatches = code.astype(np.int64) @ ~code.T
    return int((mismatches + mismatches.T)[np.triu_indices(len(code), 1)].min())


def train_language_model(passages: Sequence[tuple[str, str]]) -> LanguageModel:
    """Fit all bit classifiers on (language, text) pairs using Adagrad and balanced class weights."""
    snippets = [
        (language, snippet)
        for language, text in passages
        for snippet in _split_into_snippets(text)
    ]
    languages, labels = np.unique(
        [language for language, _ in snippets], return_inverse=True
    )
    code = generate_codewords(max(len(languages), 1))
    weights = np.zeros((2**HASH_BITS + 1, code.shape[1]), np.float32)
    if not snippets:
        return LanguageModel((UNDETERMINED,), code, weights, np.ones(code.shape))

    texts = pa.array([snippet for _, snippet in snippets])
    class_weights = len(labels) / len(languages) / np.bincount(labels)
    order = np.random.default_rng(0).permutation(len(labels))
    batches = np.array_split(order, math.ceil(len(order) / _BATCH_SNIPPETS))
    squared_gradients = np.full_like(weights, 1e-2)
    correct_counts = np.ones(code.shape)
    for batch in batches * math.ceil(_MIN_UPDATES / len(batches)):
        ngrams = _NGrams.of(texts.take(batch))
        scale = _evidence_scale(ngrams.letters)
        margins = ngrams.total(weights) * scale
        bits = code[labels[batch]]
        # Progressive validation: score each batch before training on it to measure accuracy on unseen text.
        np.add.at(correct_counts, labels[batch], (margins > 0) == bits)
        rows, gradient = ngrams.spread(
            (sigmoid(margins) - bits) * scale * class_weights[labels[batch], None]
        )
        squared_gradients[rows] += gradient**2
        weights[rows] -= _LEARNING_RATE * gradient / np.sqrt(squared_gradients[rows])
        weights[0] = 0
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), code, weights, decoding_weights)


@dataclass(frozen=True)
class _NGrams:
    """Hashed n-grams of a batch of strings, stored as weight matrix row indices by length and position.

    An n-gram lies within a run of letters and may include the boundary at either end. Row 0 is padding.
    """

    rows: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> _NGrams:
        lowercased = pc.utf8_lower(strings)
        offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        joined = (
            " "
            + " ".join(lowercased.to_numpy(zero_copy_only=False))
            + " " * MAX_NGRAM_LENGTH
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_letter = _letter_table()[code_points]
        code_points = (code_points * is_letter).astype(np.uint64)

        size = offsets[-1]
        rows = np.zeros((MAX_NGRAM_LENGTH, size), np.int32)
        hashes = np.ones(size, np.uint64)
        valid = is_letter[:size]
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = mix_bits(hashes + code_points[shift : shift + size])
            if shift == 1:
                valid = valid | is_letter[1 : 1 + size]
            elif shift > 1:
                valid = valid & is_letter[shift - 1 : shift - 1 + size]
            rows[shift] = (
                (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32) + 1
            ) * valid
        return cls(
            rows, offsets, segment_sum(is_letter[:size].astype(np.int64), offsets)
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each string's n-grams."""
        return segment_sum(
            sum(weights.take(rows, axis=0) for rows in self.rows), self.offsets
        )

    def spread(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active weight rows and their gradients, summing per-string errors over each occurrence."""
        rows, inverse = np.unique(self.rows.ravel(), return_inverse=True)
        ngram_errors = np.tile(
            np.repeat(errors.T, np.diff(self.offsets), axis=1), MAX_NGRAM_LENGTH
        )
        return rows, np.stack(
            [np.bincount(inverse, bit_errors) for bit_errors in ngram_errors], axis=1
        )


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _evidence_scale(letter_counts: np.ndarray) -> np.ndarray:
    return (
        np.sqrt(np.minimum(letter_counts, FULL_EVIDENCE_LETTERS))
        / np.maximum(letter_counts, 1)
    )[:, None]


def _split_into_snippets(text: str) -> Iterator[str]:
    words = [word for word in text.split() if any(map(str.isalpha, word))]
    lengths = cycle(SNIPPET_WORDS)
    while words:
        length = next(lengths)
        yield " ".join(words[:length])
        words = words[length:]


def _predict(
    texts: pa.Array, model: LanguageModel, min_lead: float
) -> tuple[np.ndarray, ...]:
    words = TokenizedTexts.of(texts)
    ngrams = _NGrams.of(words.vocabulary)
    letter_counts = words.total(ngrams.letters)
    probabilities = model.decode(
        words.total(ngrams.total(model.weights)) * _evidence_scale(letter_counts)
    )
    predictions = np.where(
        letter_counts > 0,
        np.array(model.languages)[probabilities.argmax(axis=1)],
        UNDETERMINED,
    )
    second_score, top_score = np.sort(np.pad(probabilities, ((0, 0), (1, 0))), axis=1)[
        :, -2:
    ].T
    is_determined = predictions != UNDETERMINED
    return (
        predictions,
        top_score * is_determined,
        ~is_determined | (top_score - second_score < min_lead),
    )
