"""Language-independent surface features used to train the text quality model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadlens.llm.common.batches import (
    TokenizedTexts,
    distinct,
    sanitize_utf8,
    with_computed_columns,
)

# Each pattern defines a ratio feature: the fraction of a text's words that match it.
WORD_KINDS = {
    "short": r"^\pL{1,3}$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "upper_case": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "without_letters": r"^\PL+$",
    "with_digits": r"[0-9]",
    "with_symbols": r"[#*$%&|<>{}~^=\\]",
    "exclaimed": r"[!?]$",
    "ending_a_clause": r"[.,;:]$",
}
RATIO_FEATURES = (*WORD_KINDS, "same_as_previous", "seen_before", "pair_seen_before")
FEATURES = (
    "log_words",
    "log_word_length",
    *RATIO_FEATURES,
    *(f"root_{name}" for name in RATIO_FEATURES),
)


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array of `FEATURES` for the full text. All are 0 if the text is null or has no words."""
    return with_computed_columns(
        docs, sanitize_utf8(), _feature_lists, "features array<float>"
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute a feature matrix with one row of `FEATURES` per text."""
    words = TokenizedTexts.of(texts)
    kind_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_KINDS.values()
    ]
    word_features = [pc.utf8_length(words.vocabulary), *kind_masks]
    totals = words.total(
        np.column_stack([np.asarray(values, np.int32) for values in word_features])
    )
    means = (
        np.column_stack([totals, *_count_repetitions(words)])
        / np.maximum(words.counts, 1)[:, None]
    )
    mean_lengths, ratios = means[:, 0], means[:, 1:]
    return np.column_stack(
        [np.log1p(words.counts), np.log1p(mean_lengths), ratios, np.sqrt(ratios)]
    )


def _count_repetitions(words: TokenizedTexts) -> list[np.ndarray]:
    """Count consecutive duplicate words, repeated unigrams and repeated bigrams in each text."""
    n_texts = len(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    unigram_keys = text_indices * vocab_size + words.codes
    bigram_keys = (unigram_keys[:-1] * vocab_size + words.codes[1:])[
        text_indices[:-1] == text_indices[1:]
    ]
    return [
        np.bincount(
            text_indices[1:][unigram_keys[1:] == unigram_keys[:-1]], minlength=n_texts
        ),
        words.counts
        - np.bincount(distinct(unigram_keys) // vocab_size, minlength=n_texts),
        np.maximum(words.counts - 1, 0)
        - np.bincount(distinct(bigram_keys) // vocab_size**2, minlength=n_texts),
    ]


def _feature_lists(texts: pa.Array) -> tuple[list[np.ndarray]]:
    return (list(text_features(texts).astype(np.float32)),)
