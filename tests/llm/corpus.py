"""Synthetic documents and helpers for the text operator tests."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadlens.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# The operators' output and intermediate column names, some in a different case, plus one that needs quoting in Spark.
CONFLICTING_COLUMNS = """
    Score features strength size key origin plan row draw place stratum count c0 digest node bucket stats
    text_stats kept signatures secrets personal_data token_ids ambiguous lang_pred has_words a.b`c
""".split()

_VOCABULARY = ["the", "of", "and", "is"] * 30 + [
    a + b + c for a in "bcdfghkl" for b in "aeiou" for c in "mnprst"
]


def generate_text(num_words: int, seed: int = 0) -> str:
    return " ".join(Random(seed).choices(_VOCABULARY, k=num_words))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(_VOCABULARY)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Sequence[str | None], **overrides) -> list[dict]:
    return [
        {"doc_id": n, "text": text, "lang": "en", "source": "web"} | overrides
        for n, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering null, empty, very long and duplicate texts, a duplicate row, and nulls in each column."""
    rows = make_document_rows(
        [
            None,
            "",
            " \n\t",
            "12 ?",
            "É x\x0b𝒳",
            generate_text(80),
            generate_text(80),
            generate_text(30_000, 1),
        ]
    )
    rows += [
        {"doc_id": 8, "text": generate_text(70, 2)},
        {"text": generate_text(60, 3), "lang": "en", "source": "news"},
    ]
    return [*rows, rows[5]]


def documents(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def brute_force_components(
    sets: Mapping[int, set], are_linked: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component. ``are_linked`` takes intersection and union sizes."""
    components = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id in combinations(sets, 2):
        overlap = len(sets[left_id] & sets[right_id])
        if overlap and are_linked(
            overlap, len(sets[left_id]) + len(sets[right_id]) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            if low != high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return components


def generate_near_duplicates() -> list[str]:
    """Generate texts spanning a range of similarities using edits, chained edits, prefixes and a shared passage."""
    texts = []
    for seed in range(12):
        base_text = generate_text(60 + 25 * seed, seed)
        texts += [
            mutate_text(base_text, num_edits, 100 * seed + num_edits)
            for num_edits in range(7)
        ]
        texts += [
            " ".join(base_text.split()[:-num_dropped]) for num_dropped in (3, 6, 12, 24)
        ]
    current_text = generate_text(150, 50)
    for step in range(40):
        texts.append(current_text := mutate_text(current_text, 2, step))
    texts += [
        generate_text(60, 60) + " " + generate_text(suffix_len, 70 + suffix_len)
        for suffix_len in range(25)
    ]
    texts += [mutate_text(generate_text(100, 61), 1, seed) for seed in range(150)]
    Random(0).shuffle(texts)
    return texts
