"""An exact Jaccard self-join using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Prune sets with too many private tokens (found in no other document) to meet the threshold.
3. Partition the remaining sets into small groups of similar sets, each stored with its token union.
4. Build the token-group matrix from the unions. Its columns identify groups that share a rare token.
5. Use a set's overlap with a candidate group's union as an upper bound on its overlap with every
   member, and compare it with the members only if that bound meets the threshold.

The grouping affects performance only, never the result.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from loadlens.functions import column_named
from loadlens.llm.common.batches import (
    map_batches,
    sanitize_utf8,
    with_computed_columns,
)
from loadlens.llm.common.frames import broadcast_join_if_small, stored
from loadlens.llm.common.linking import (
    JaccardThreshold,
    generate_candidate_pairs,
    find_linked_components,
)
from loadlens.llm.jaccard import groups as group_tasks
from loadlens.llm.jaccard.private import count_private_tokens
from loadlens.llm.jaccard.shingles import build_shingle_sets
from loadlens.sources.folders import scratch_folder

# Sets with the same minimum token are hashed into buckets of about this many members or tokens.
BUCKET_MEMBERS = 128
BUCKET_TOKENS = 250_000


def find_similar_components(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``similarity``. Each connected component is identified by its smallest document id.

    A text that is null or has no words has no shingles and no links. A text with fewer than ``width``
    words is a single shingle. Texts are never truncated. Rows that share an id are treated as one
    document, represented by their longest text; a row with a null id gets no component. Other columns
    are ignored, and empty input produces empty output.

    Args:
        count_links: Add ``n_links``, the number of other rows each row is linked to. This compares every
            pair of groups in a near-duplicate cluster, which finding components alone does not require.
    """
    threshold = JaccardThreshold.of(similarity)
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    with scratch_folder(docs.sparkSession) as scratch_dir:
        summaries, duplicate_ids = _summarise_documents(texts, width, scratch_dir)
        deduplicated = _deduplicate_by_id(
            texts.filter(col("doc_id").isNotNull()), duplicate_ids
        )
        sets = summaries.dropna().groupBy("digest", "n_shingles", "smallest")
        sets = stored(
            sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
            scratch_dir,
        )
        candidates = stored(
            _filter_by_overlap_bound(sets, deduplicated, width, threshold), scratch_dir
        )
        groups = stored(
            _group_by_min_token(
                candidates, deduplicated, width, threshold, scratch_dir
            ),
            scratch_dir,
        )
        verify = partial(_verify_pairs, groups=groups, threshold=threshold)
        postings = stored(_build_postings(groups, threshold), scratch_dir)
        components = find_linked_components(postings, verify, scratch_dir)
        if count_links:
            sets = _with_link_counts(sets, groups, postings, threshold)
        return stored(_assign_document_components(summaries, sets, groups, components))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each component from `find_similar_components`.

    Rows that share an id are deduplicated to one with the longest text. Documents with no words or a
    null id are always kept.
    """
    members = find_similar_components(docs, width, similarity).dropna()
    is_representative = col("doc_id") == col("component_id")
    duplicates = members.groupBy("doc_id", is_representative.alias("is_first")).count()
    duplicates = stored(duplicates.filter(~col("is_first") | (col("count") > 1)))
    deduplicated = broadcast_join_if_small(
        docs, duplicates.filter("NOT is_first").select("doc_id"), "doc_id", "anti"
    )
    deduplicated = _deduplicate_by_id(
        deduplicated, duplicates.filter("is_first").select("doc_id")
    )
    return deduplicated.select(*map(column_named, docs.columns))


def _dedup_priority() -> Column:
    """Return the ranking key for rows that share an id: longest text wins, with a hash as tiebreaker."""
    return struct(
        octet_length(sanitize_utf8()).alias("bytes"),
        xxhash64(sanitize_utf8()).alias("hash"),
    )


def _deduplicate_by_id(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep the highest-priority row per duplicate id. Duplicates are combined map-side before the shuffle."""
    if duplicate_ids.isEmpty():
        return docs
    versions = broadcast_join_if_small(docs, duplicate_ids, "doc_id", "semi").groupBy(
        "doc_id"
    )
    representatives = versions.agg(
        max_by(struct("*"), _dedup_priority()).alias("row")
    ).select("row.*")
    return broadcast_join_if_small(docs, duplicate_ids, "doc_id", "anti").union(
        representatives
    )


def _summarise_documents(
    texts: DataFrame, width: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the size, digest and minimum token of each row's document set, along with the duplicate ids."""
    schema = "n_shingles bigint, digest binary, smallest bigint"
    ranked = texts.withColumn("precedence", _dedup_priority())
    summarise = partial(_summarise_shingle_sets, width=width)
    summaries = stored(
        with_computed_columns(ranked, col("text"), summarise, schema, without=["text"]),
        scratch_dir,
    )
    row_summary = struct("n_shingles", "digest", "smallest")
    versions = summaries.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    versions = versions.agg(
        max_by(row_summary, "precedence").alias("chosen"), count("*").alias("rows")
    )
    duplicates = stored(versions.filter("rows > 1").drop("rows"), scratch_dir)
    summaries = broadcast_join_if_small(
        summaries, duplicates, "doc_id", "left"
    ).withColumn("chosen", coalesce("chosen", row_summary))
    return summaries.select("doc_id", "chosen.*"), duplicates.select("doc_id")


def _summarise_shingle_sets(texts: pa.Array, width: int) -> tuple[list, list, list]:
    sets = build_shingle_sets(texts, width)
    return (
        [len(tokens) for tokens in sets],
        [xxhash.xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets],
        [int(tokens[0]) if len(tokens) else None for tokens in sets],
    )


def _filter_by_overlap_bound(
    sets: DataFrame, texts: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Keep the sets whose overlap with the union of all other documents meets the threshold."""
    total_tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
    sets_with_counts = sets.drop("digest").join(
        count_private_tokens(texts, width, total_tokens), "doc_id", "left"
    )
    size = col("n_shingles")
    return sets_with_counts.filter(
        threshold.is_met(size - zeroifnull("n_private"), size)
    )


def _group_by_min_token(
    sets: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    scratch_dir: str,
) -> DataFrame:
    """Group sets in MinHash buckets: two sets share a minimum token with probability equal to their similarity."""
    load_factor = greatest(
        count("*") / BUCKET_MEMBERS, F.sum("n_shingles") / BUCKET_TOKENS
    )
    split_counts = (
        sets.groupBy("smallest")
        .agg(ceil(load_factor).alias("splits"))
        .hint("rebalance")
    )
    bucket = xxhash64("smallest", pmod(xxhash64("doc_id"), "splits"))
    buckets = stored(
        sets.join(split_counts, "smallest").select("doc_id", bucket.alias("bucket")),
        scratch_dir,
    )
    members = broadcast_join_if_small(texts, buckets, "doc_id").select(
        "bucket", "doc_id", "text"
    )
    members = members.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    build_groups = partial(group_tasks.form_groups, width=width, threshold=threshold)
    return map_batches(members, build_groups, group_tasks.GROUPS_SCHEMA)


def _select_group_records(groups: DataFrame, key: str, name: str) -> DataFrame:
    record = struct(*groups.drop("group_id").columns)
    return groups.select(col("group_id").alias(key), record.alias(name))


def _build_postings(groups: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the token-group matrix entries that could produce a link between groups."""
    matrix = groups.select("group_id", posexplode("tokens").alias("place", "token"))
    token_frequencies = (
        matrix.groupBy("token").agg(count("*").alias("n_groups")).filter("n_groups > 1")
    )
    shared_tokens = (
        matrix.join(token_frequencies.hint("rebalance"), "token")
        .groupBy("group_id")
        .agg(collect_list(struct("place", "n_groups")).alias("shared"))
    )
    group_records = _select_group_records(groups, "group_id", "group").join(
        shared_tokens, "group_id"
    )
    emit_postings = partial(group_tasks.leading_postings, threshold=threshold)
    return map_batches(group_records, emit_postings, group_tasks.POSTINGS_SCHEMA)


def _join_group_records(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(_select_group_records(groups, side, f"{side}_group"), side)
    return pairs


def _verify_pairs(
    pairs: DataFrame, groups: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    compare = partial(group_tasks.linked_pairs, threshold=threshold)
    return map_batches(
        _join_group_records(pairs, groups), compare, "left bigint, right bigint"
    )


def _with_link_counts(
    sets: DataFrame, groups: DataFrame, postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    members = groups.select(
        "group_id", posexplode("members").alias("place", "doc_id")
    ).join(sets, "doc_id")
    copies = sort_array(collect_list(struct("place", "copies")))["copies"].alias(
        "copies"
    )
    weighted_groups = groups.join(members.groupBy("group_id").agg(copies), "group_id")
    pairs = generate_candidate_pairs(postings).union(
        groups.select("group_id", "group_id")
    )
    count_similar = partial(group_tasks.similar_counts, threshold=threshold)
    counts = map_batches(
        _join_group_records(pairs, weighted_groups),
        count_similar,
        "doc_id bigint, similar bigint",
    )
    totals = counts.groupBy("doc_id").agg(F.sum("similar").alias("similar"))
    return sets.join(totals, "doc_id", "left").withColumn(
        "n_links", coalesce("similar", "copies") - 1
    )


def _assign_document_components(
    summaries: DataFrame, sets: DataFrame, groups: DataFrame, components: DataFrame
) -> DataFrame:
    member_components = groups.join(
        components, col("group_id") == col("node"), "left"
    ).select(
        explode("members").alias("doc_id"),
        coalesce("component", "group_id").alias("component"),
    )
    count_columns = ["n_links"] if "n_links" in sets.columns else []
    by_digest = sets.join(member_components, "doc_id", "left").select(
        "digest", coalesce("component", "doc_id").alias("component_id"), *count_columns
    )
    is_linkable = col("doc_id").isNotNull() & col("digest").isNotNull()
    joined = summaries.filter(is_linkable).join(by_digest, "digest")
    unlinkable = summaries.filter(~is_linkable).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    columns = ["doc_id", "n_shingles", "component_id", *count_columns]
    return joined.select(columns).union(unlinkable.select(columns))
