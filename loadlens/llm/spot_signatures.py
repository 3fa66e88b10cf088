"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008) using native DataFrame operations.

Stopwords are frequent in prose and rare in menus and adverts. A *spot signature* is a stopword (the
anchor) plus the chain of content words that follows it, and a text's fingerprint is the set of its
signatures. Sets are partitioned by length, because only sets of comparable length can be similar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from loadlens.llm.common.expressions import let, text_or_empty
from loadlens.llm.common.frames import stored
from loadlens.llm.common.linking import JaccardThreshold, find_linked_components
from loadlens.sources.folders import scratch_folder

# Articles, forms of "to be" and other stopwords in English, German, French and Spanish.
ANCHORS = tuple("""
    the a an is are was be of and to in that it for on with as this by at from
    der die das den dem des ein eine ist und zu von mit auf für im nicht sich als
    le la les un une est et de du en que qui pour dans sur par pas au avec
    el los las una es y del al con por para se su no
    """.split())
# After this many words without an anchor (e.g. in lists or other languages), every word acts as one.
MAX_GAP = 16


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = ANCHORS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """Return the distinct 64-bit signature hashes of the full text in ascending order.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th content
    word after its anchor, up to ``chain_length`` words. Words before the first anchor, and those
    more than `MAX_GAP` after the previous anchor, also start chains, so the result is empty only
    if the text is null or has no words.
    """

    def hash_signature(anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = range(distance - 1, chain_length * distance, distance)
        return xxhash64(
            anchor, *(get(content_words, start + offset) for offset in offsets)
        )

    def build_signatures(
        words: Column, content_words: Column, anchor_positions: Column
    ) -> Column:
        # The k-th anchor, at word index p, is preceded by p - k content words.
        anchored = transform(
            anchor_positions,
            lambda p, k: hash_signature(words[p], content_words, p - k),
        )
        starts = transform(anchor_positions, lambda p, k: p - k)
        bounds = concat(array(lit(-MAX_GAP)), starts, array(F.size(content_words)))
        unanchored = transform(
            let(bounds, _positions_in_long_gaps),
            lambda i: hash_signature(content_words[i], content_words, i + 1),
        )
        return sort_array(array_distinct(concat(anchored, unanchored)))

    def build_from_markers(words: Column, anchor_markers: Column) -> Column:
        content_words = F.filter(words, lambda _, i: anchor_markers[i].isNull())
        return let(
            content_words,
            lambda content: let(
                array_compact(anchor_markers), partial(build_signatures, words, content)
            ),
        )

    def build_from_words(words: Column) -> Column:
        anchor_markers = transform(words, lambda word, i: when(word.isin(*anchors), i))
        return let(anchor_markers, partial(build_from_markers, words))

    lowercased = lower(coalesce(text, lit("")))
    return let(
        regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0), build_from_words
    )


def with_signatures(docs: DataFrame, anchors: Sequence[str] = ANCHORS) -> DataFrame:
    """Add ``signatures``, the `spot_signatures` of each row's text."""
    return docs.withColumn("signatures", spot_signatures(text_or_empty(), anchors))


def to_fingerprint(signatures: Column) -> Column:
    """Serialise signatures as a comma-separated string of hexadecimal values."""
    return concat_ws(",", transform(signatures, lambda value: F.hex(value)))


def length_partition(signatures: Column, similarity: float) -> Column:
    """Return a set's length partition. Pairs that meet ``similarity`` get equal or adjacent partitions."""
    width = math.log(1 / similarity) + 1e-6
    return floor(log(greatest(F.size(signatures), lit(1))) / width)


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float | None = None
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If ``min_similarity`` is given, pairs whose length partitions are too far apart to reach it
    return 0 without computing the intersection.
    """

    def compute_jaccard(overlap: Column) -> Column:
        return coalesce(
            try_divide(overlap, F.size(left) + F.size(right) - overlap), lit(1.0)
        )

    similarity = let(F.size(array_intersect(left, right)), compute_jaccard)
    if min_similarity is None:
        return similarity
    partition_distance = F.abs(
        length_partition(left, min_similarity) - length_partition(right, min_similarity)
    )
    return when(partition_distance <= 1, similarity).otherwise(0.0)


def find_near_duplicate_components(
    signatures_df: DataFrame, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures`` and ``component_id`` for each (``doc_id``, ``signatures``) row.

    Documents match if their Jaccard similarity is at least ``similarity``, with no false negatives.
    Each connected component is labelled with its smallest document id. Empty sets match nothing,
    duplicate rows get identical results, a null id gets a null component, and empty input produces
    empty output.
    """
    threshold = JaccardThreshold.of(similarity)
    size = zeroifnull(array_size("signatures")).cast("long")
    digest = when(size > 0, unhex(md5(to_fingerprint(col("signatures")))))
    columns = (
        col("doc_id").cast("long"),
        "signatures",
        size.alias("size"),
        digest.alias("digest"),
    )
    with scratch_folder(signatures_df.sparkSession) as folder:
        docs = stored(signatures_df.select(*columns), folder)
        representatives_df = stored(
            docs.dropna().groupBy("digest").agg(F.min("doc_id").alias("node")), folder
        )
        sets_df = docs.withColumnRenamed("doc_id", "node").join(
            representatives_df, ["node", "digest"], "semi"
        )
        sets_df = stored(sets_df.drop("digest").dropDuplicates(["node"]), folder)
        verify = partial(_filter_similar_pairs, sets=sets_df, threshold=threshold)
        components_df = find_linked_components(
            stored(_build_inverted_index(sets_df, similarity), folder), verify, folder
        )

        component_lookup_df = representatives_df.join(
            components_df, "node", "left"
        ).select("digest", coalesce("component", "node").alias("component_id"))
        is_eligible = col("doc_id").isNotNull() & col("digest").isNotNull()
        ineligible_df = docs.filter(~is_eligible).withColumn(
            "component_id", col("doc_id")
        )
        assigned_df = (
            docs.filter(is_eligible)
            .join(component_lookup_df, "digest")
            .unionByName(ineligible_df)
        )
        return stored(
            assigned_df.select(
                "doc_id", col("size").alias("n_signatures"), "component_id"
            )
        )


def _positions_in_long_gaps(bounds: Column) -> Column:
    """Return the positions at least `MAX_GAP` after one boundary and before the next."""

    def get_gap_positions(start: Column, k: Column) -> Column:
        first, end = start + MAX_GAP, get(bounds, k + 1)
        return when(first < end, sequence(first, end - 1))

    return flatten(
        F.filter(
            transform(bounds, get_gap_positions),
            lambda positions: positions.isNotNull(),
        )
    )


def _build_inverted_index(sets: DataFrame, similarity: float) -> DataFrame:
    """Index each set's rarest signatures (prefix filtering) under its length partition and the next."""
    threshold = JaccardThreshold.of(similarity)
    partition = length_partition(col("signatures"), similarity).alias("partition")
    postings_df = sets.select(
        "node", "size", partition, explode("signatures").alias("signature")
    )
    counts_df = (
        postings_df.groupBy("signature").count().filter("count > 1").hint("rebalance")
    )
    shared_by_node = postings_df.join(counts_df, "signature").groupBy(
        "node", "size", "partition"
    )
    # Signatures unique to a set are the rarest, so dropping them doesn't change shared ones' suffix lengths.
    by_frequency_desc = sort_array(
        collect_list(struct("count", "signature")), asc=False
    )
    ranked_df = shared_by_node.agg(by_frequency_desc.alias("shared")).select(
        "node",
        "size",
        "partition",
        posexplode("shared.signature").alias("after", "signature"),
    )
    suffix_length = col("after").cast("long") + 1
    size = col("size")
    keys = array(
        *(xxhash64("signature", col("partition") + offset) for offset in (0, 1))
    )
    return ranked_df.filter(threshold.is_met(suffix_length, size)).select(
        explode(keys).alias("token"),
        "node",
        "size",
        threshold.reach(suffix_length, size).alias("reach"),
        lit(1).alias("weight"),
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(
            sets.select("node", "signatures").toDF(side, f"{side}_set"), side
        )
    overlap = F.size(array_intersect("left_set", "right_set")).cast("long")
    total_size = F.size("left_set") + F.size("right_set")
    is_similar = let(
        overlap, lambda n_shared: threshold.is_met(n_shared, total_size - n_shared)
    )
    return pairs.filter(is_similar).select("left", "right")
