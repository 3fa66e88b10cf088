"""Compute connected components of an exact Jaccard join from an inverted index of rare tokens.

Uses prefix and positional filtering (Xiao et al., 2008). With tokens globally ordered by ascending
frequency, the overlap of two sets is bounded by the number of tokens remaining in either set from
their first common token. For threshold t, that token must therefore be in the first ``1 - t`` of
both sets, and its position gives an upper bound on the size of a matching set: its ``reach``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from loadlens.errors import InputError
from loadlens.llm.common.components import connected_components
from loadlens.llm.common.frames import stored


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction for exact comparisons on arrays and columns."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a decimal similarity such as 0.8."""
        if not 0 < similarity <= 1:
            raise InputError(
                f"A similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, union):
        """Return whether ``overlap / union`` is at least the threshold."""
        return overlap * self.denominator >= union * self.numerator

    def reach(self, overlap, size):
        """Return the maximum size of a set that can match a set of ``size`` with the given overlap."""
        return overlap * (self.numerator + self.denominator) / self.numerator - size


def find_linked_components(
    postings: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    staging_dir: str,
) -> DataFrame:
    """Return the `connected_components` of the similarity graph.

    ``postings`` must be materialized, with one row per ``node`` and prefix ``token``: the node's minimum
    ``size``, its maximum ``reach`` from that token, and a ``weight``. ``verify_pairs`` takes candidate
    pairs ``(left, right)`` and returns those that are similar.

    Each node is first compared with the hub (highest-weight node) of each of its tokens, which connects
    a cluster of near-duplicates in linear work. All remaining pairs that could merge two components are
    then verified. Pairs within a component can't change the result and are never generated.
    """
    hub_pairs = stored(_hub_candidate_pairs(postings), staging_dir)
    components = connected_components(verify_pairs(hub_pairs), staging_dir)
    cross_pairs = _cross_component_pairs(postings, components, staging_dir).join(
        hub_pairs, ["left", "right"], "anti"
    )
    cross_pairs = stored(cross_pairs, staging_dir)
    if cross_pairs.isEmpty():
        return components
    return connected_components(
        verify_pairs(cross_pairs).union(components), staging_dir
    )


def generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return all candidate node pairs ``(left, right)``, including those within the same component."""
    return _distinct_pairs(
        postings.alias("own").join(postings.alias("other"), "token"), "own", "other"
    )


def _passes_size_filter(left_alias: str, right_alias: str) -> Column:
    return (col(f"{right_alias}.size") <= col(f"{left_alias}.reach")) & (
        col(f"{left_alias}.size") <= col(f"{right_alias}.reach")
    )


def _distinct_pairs(
    joined_df: DataFrame, left_alias: str, right_alias: str
) -> DataFrame:
    nodes = col(f"{left_alias}.node"), col(f"{right_alias}.node")
    pairs = joined_df.filter(
        (nodes[0] != nodes[1]) & _passes_size_filter(left_alias, right_alias)
    )
    return pairs.select(
        least(*nodes).alias("left"), greatest(*nodes).alias("right")
    ).distinct()


def _hub_candidate_pairs(postings: DataFrame) -> DataFrame:
    slack = (col("reach") - col("size")).alias("slack")
    hub = F.max(struct("weight", slack, "node", "size", "reach"))
    hubs = postings.groupBy("token").agg(hub.alias("hub")).hint("rebalance")
    return _distinct_pairs(postings.alias("own").join(hubs, "token"), "own", "hub")


def _cross_component_pairs(
    postings: DataFrame, components: DataFrame, staging_dir: str
) -> DataFrame:
    """Return cross-component candidate pairs, pruning on component size bounds before joining members."""
    labelled = postings.join(components, "node", "left")
    labelled = stored(
        labelled.withColumn("component", coalesce("component", "node")), staging_dir
    )
    bounds = labelled.groupBy("token", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    candidate_components = (
        labelled.alias("own")
        .join(bounds.alias("other"), "token")
        .filter(
            (col("own.component") < col("other.component"))
            & _passes_size_filter("own", "other")
        )
        .select(
            "token",
            "other.component",
            struct("node", "own.size", "own.reach").alias("own"),
        )
    )
    candidate_members = candidate_components.join(
        labelled.alias("member"), ["token", "component"]
    )
    return _distinct_pairs(candidate_members, "own", "member")
