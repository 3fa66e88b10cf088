"""Mix sources to target weights using only DataFrame operations.

Each source gets a word budget. It is first filled with complete epochs, which repeat every document in
the source. The remainder is a weighted sample without replacement (Efraimidis and Spirakis, 2006): a
document's sampling key is an exponential draw divided by its quality, and documents are selected in
key order for as long as that brings their total size closer to the budget.

The sampling plan has one row per source with its cutoff key, so the texts are never sorted. They are
shuffled only if the plan is too large to broadcast. No task processes all sources, or all rows of a
large source.

Null is treated as a separate source. A document with no words, including a null text, is never selected.
Rows with the same id and text share a key, so they are selected or dropped together. Empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadlens.errors import InputError
from loadlens.llm.common.expressions import (
    WORD,
    count_characters,
    count_matches,
    text_or_empty,
)
from loadlens.llm.common.frames import stored, uniform, with_rank
from loadlens.operators.joins import join_lookup
from loadlens.sources.folders import scratch_folder

MIN_QUALITY = 1e-3


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources, in code point order with null last. The mix has ``share`` times the word
    count of the corpus. No source is repeated more than ``max_epochs`` times; any shortfall is
    redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise InputError(
                "A mix needs weights, and none of its settings may be negative"
            )


def plain_text_ratio(text: Column) -> Column:
    """Return the default quality weight, which falls from 1 as the ratio of symbols and exclamation marks rises."""
    symbol_ratio = try_divide(count_characters(text, "[#*$%&|<>!]"), length(text))
    return F.pow(1 - symbol_ratio, 8)


def allot(
    docs: DataFrame, recipe: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Return the mix allocation for each row of ``docs``, without the text.

    The columns are ``doc_id``, ``source``, ``size`` in words, the ``source_size`` and its ``target``,
    the document's ``copies``, and the words ``taken``. ``quality`` is a column of weights that defaults
    to `plain_text_ratio`. Weights are floored at `MIN_QUALITY`, which also replaces null and NaN.
    """
    keyed_docs = stored(_assign_sampling_keys(docs, recipe, quality))
    copies = _copies(col("plan"), col("key"), col("size") > 0)
    return _join_sources(keyed_docs, _build_sampling_plan(keyed_docs, recipe)).select(
        "doc_id",
        "origin.source",
        "size",
        "plan.source_size",
        "plan.target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that `allot` assigns to it."""
    with scratch_folder(docs.sparkSession) as scratch_dir:
        plan = _build_sampling_plan(
            stored(_assign_sampling_keys(docs, recipe, quality), scratch_dir), recipe
        )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _source_join_key(),
        _key(recipe, quality),
        text_or_empty().rlike(WORD).alias("has_words"),
    )
    copies = _copies(col("plan"), col("key"), col("has_words")).cast("int")
    repeated = _join_sources(keyed_docs, plan).select(
        "row", explode(array_repeat(lit(0), copies))
    )
    return repeated.select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _key(recipe: MixConfig, quality: Column | None) -> Column:
    text = text_or_empty()
    weight = plain_text_ratio(text) if quality is None else quality.cast("double")
    weight = greatest(nanvl(weight, lit(0.0)), lit(MIN_QUALITY))
    key = -log(uniform("doc_id", text, seed=recipe.seed)) / weight
    return greatest(key, lit(1e-300)).alias("key")


def _assign_sampling_keys(
    docs: DataFrame, recipe: MixConfig, quality: Column | None
) -> DataFrame:
    word_count = count_matches(text_or_empty(), WORD).alias("size")
    return docs.select("doc_id", _source_join_key(), word_count, _key(recipe, quality))


def _copies(plan: Column, key: Column, has_words: Column) -> Column:
    is_sampled = (key < plan.last_key) | ((key == plan.last_key) & plan.takes_last)
    return when(has_words, plan.epochs + is_sampled.cast("long")).otherwise(0)


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source. If there are too many sources to broadcast, shuffle and salt the large ones."""
    return join_lookup(
        df,
        sources,
        "origin",
        sources.select("origin", col("rows").alias("copies")),
        col("key"),
    )


def _with_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    scratch_dir: str,
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    round_robin_weight = lit([float(weight) for weight in weights])[
        col("rank") % len(weights)
    ]
    return (
        with_rank(sources, source.asc_nulls_last(), scratch_dir)
        .withColumn("weight", round_robin_weight)
        .drop("rank")
    )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count: its weight times a common scale, capped at its capacity.

    Each iteration redistributes the shortfall of exhausted sources, which raises the scale. This is Newton's
    method on a concave, piecewise linear sum, so a few iterations suffice for any number of sources.
    """
    weight = col("weight")
    capacity = (col("source_size") * recipe.max_epochs).cast("double")
    total_budget = F.sum("source_size") * float(recipe.share)

    def compute_next_scale(scale: float) -> float:
        is_exhausted = capacity <= weight * scale
        remaining_budget = total_budget - zeroifnull(
            F.sum(when(is_exhausted, capacity))
        )
        return (
            sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_exhausted, weight)))
            ).first()[0]
            or 0.0
        )

    scale = 0.0
    while (next_scale := compute_next_scale(scale)) > scale:
        scale = next_scale
    return sources.withColumn("target", least(capacity, weight * scale))


def _build_sampling_plan(keyed_docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return ``rows`` and a ``plan`` (target, complete epochs and sampling cutoff) for each ``origin``.

    The cutoff is found with two prefix sums, over bands of keys and then within one band. Each covers
    about the square root of a source's row count, so it scales even if one source dominates the corpus.
    """
    target_words = F.round("target").cast("long")
    source_size = nullif("source_size", lit(0))
    budget_columns = {
        "budget": target_words % source_size,
        "epochs": ((target_words - target_words % source_size) / source_size).cast(
            "long"
        ),
        "bands": ceil(sqrt("rows") / 8),
    }
    sizes = keyed_docs.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    with scratch_folder(keyed_docs.sparkSession) as scratch_dir:
        sources = _with_targets(
            stored(_with_weights(sizes, recipe.weights, scratch_dir), scratch_dir),
            recipe,
        ).withColumns(budget_columns)
        banded = _join_sources(keyed_docs, sources).withColumn(
            "band", floor(log("key") * col("bands"))
        )
        cutoff_bands = _find_budget_cutoff(banded, "band").select(
            "origin", "band", "budget"
        )
        cutoff_keys = _find_budget_cutoff(
            banded.drop("budget").join(cutoff_bands, ["origin", "band"]), "key"
        )
        includes_cutoff = 2 * col("budget") >= col("words")
        cutoffs = cutoff_keys.select(
            "origin", col("key").alias("last_key"), includes_cutoff.alias("takes_last")
        )
        plan = struct("source_size", "target", "epochs", "last_key", "takes_last")
        return stored(
            sources.join(cutoffs, "origin", "left").select(
                "origin", "rows", plan.alias("plan")
            )
        )


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Return each source's first ``order_column`` value that would overrun the budget, and the remaining budget."""
    word_counts = df.groupBy("origin", "budget", order_column).agg(
        F.sum("size").alias("words")
    )
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = col("budget") - zeroifnull(F.sum("words").over(preceding_window))
    return word_counts.withColumn("budget", remaining_budget).filter(
        "budget >= 0 AND budget < words"
    )
