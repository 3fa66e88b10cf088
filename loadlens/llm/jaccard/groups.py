"""Groups of similar sets (the rows of the token-group matrix) and executor-side operations on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from loadlens.llm.common.batches import SLICE_BYTES, Batches, distinct, list_array
from loadlens.llm.common.linking import JaccardThreshold
from loadlens.llm.jaccard.shingles import iter_shingled_rows

GROUPS_SCHEMA = (
    "group_id bigint, members array<bigint>, tokens array<bigint>, bitmaps binary"
)
POSTINGS_SCHEMA = "token bigint, node bigint, size bigint, reach double, weight bigint"


@dataclass(frozen=True)
class Group:
    """Token sets stored as their sorted union, ``tokens``, and one bitmap over that union per member."""

    members: np.ndarray
    tokens: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, sets: Mapping[int, np.ndarray]) -> Group:
        """Build a group from non-empty token sets keyed by id."""
        union = distinct(np.concatenate(list(sets.values())))
        bitmaps = [
            _build_bitmap(np.searchsorted(union, tokens), len(union))
            for tokens in sets.values()
        ]
        return cls(np.fromiter(sets, np.int64), union, np.stack(bitmaps))

    @classmethod
    def read(cls, record: pa.StructScalar) -> Group:
        """Deserialize a group from an Arrow struct of its stored columns."""
        members, tokens = (
            record[name].values.to_numpy() for name in ("members", "tokens")
        )
        bitmaps = np.frombuffer(record["bitmaps"].as_py(), np.uint64)
        return cls(members, tokens, bitmaps.reshape(len(members), -1))

    @cached_property
    def sizes(self) -> np.ndarray:
        """The token count of each member."""
        return _popcount(self.bitmaps)

    def masks(self) -> Iterator[np.ndarray]:
        """Yield a boolean mask over the group's tokens for each member."""
        for bitmap in self.bitmaps:
            yield np.unpackbits(bitmap.view(np.uint8), count=len(self.tokens)).view(
                bool
            )

    def search(self, query: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
        """Return the indices of the members that are similar to the ``query`` set.

        The query's overlap with the union is an upper bound on its overlap with any member. The bitmaps
        are scanned only if that bound could meet the threshold.
        """
        indices = np.searchsorted(self.tokens, query)
        indices = indices[self.tokens.take(indices, mode="clip") == query]
        max_overlap = len(indices)
        if not threshold.is_met(
            max_overlap, len(query) + max(self.sizes.min() - max_overlap, 0)
        ):
            return indices[:0]
        overlaps = _popcount(self.bitmaps & _build_bitmap(indices, len(self.tokens)))
        return np.flatnonzero(
            threshold.is_met(overlaps, self.sizes + len(query) - overlaps)
        )


def form_groups(batches: Batches, width: int, threshold: JaccardThreshold) -> Batches:
    """Build `GROUPS_SCHEMA` batches from ``(bucket, doc_id, text)`` rows sorted by bucket.

    Each group is a connected component of a bucket's similarity graph, identified by its minimum member id.
    """
    buckets = groupby(iter_shingled_rows(batches, width), key=itemgetter(0))
    sets = ({doc_id: tokens for _, doc_id, tokens in rows} for _, rows in buckets)
    return _to_record_batches(
        group for bucket in sets for group in _split_into_components(bucket, threshold)
    )


def leading_postings(batches: Batches, threshold: JaccardThreshold) -> Batches:
    """Yield `POSTINGS_SCHEMA` batches for tokens in any member's prefix that also occur in another group.

    Input rows hold a ``group`` and its ``shared`` tokens, each given by its index in the union and group count.
    """
    for batch in batches:
        rows = zip(batch["group"], batch["shared"], strict=True)
        postings = [
            _build_postings(Group.read(group), shared.values, threshold)
            for group, shared in rows
        ]
        if postings:
            yield pa.concat_batches(postings)


def linked_pairs(batches: Batches, threshold: JaccardThreshold) -> Batches:
    """Filter to the pairs ``(left, right)`` where a member of one group is similar to a member of the other."""
    for batch in batches:
        pairs = zip(batch["left_group"], batch["right_group"], strict=True)
        is_linked = [
            _are_linked(Group.read(a), Group.read(b), threshold) for a, b in pairs
        ]
        yield batch.select(["left", "right"]).filter(pa.array(is_linked, pa.bool_()))


def similar_counts(batches: Batches, threshold: JaccardThreshold) -> Batches:
    """For each member ``doc_id`` in a pair of groups, count the ``similar`` documents in the other group.

    Members are weighted by their document counts in ``copies``. A group may be paired with itself.
    """
    for batch in batches:
        members, counts = [], []
        for records in zip(batch["left_group"], batch["right_group"], strict=True):
            left, right = map(Group.read, records)
            left_copies, right_copies = (
                record["copies"].values.to_numpy() for record in records
            )
            match_matrix = np.zeros((len(left.members), len(right.members)), np.int64)
            for row, mask in zip(match_matrix, left.masks(), strict=True):
                row[right.search(left.tokens[mask], threshold)] = 1
            is_cross_group = left.members[0] != right.members[0]
            members += [left.members, right.members]
            counts += [
                match_matrix @ right_copies,
                left_copies @ match_matrix * is_cross_group,
            ]
        if members:
            yield pa.record_batch(
                {"doc_id": np.concatenate(members), "similar": np.concatenate(counts)}
            )


def _build_bitmap(indices: np.ndarray, length: int) -> np.ndarray:
    bits = np.zeros(-(-length // 64) * 64, bool)
    bits[indices] = True
    return np.packbits(bits).view(np.uint64)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _split_into_components(
    sets: Mapping[int, np.ndarray], threshold: JaccardThreshold
) -> Iterator[Group]:
    bucket = Group.of(sets)
    labels = np.arange(len(sets))
    for position, tokens in enumerate(sets.values()):
        if not labels.any():
            yield bucket
            return
        matched_labels = labels[bucket.search(tokens, threshold)]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    for label in distinct(labels):
        yield Group.of(
            {
                member: sets[member]
                for member in bucket.members[labels == label].tolist()
            }
        )


def _to_record_batches(groups: Iterable[Group]) -> Batches:
    buffer, buffer_bytes = [], 0
    for group in groups:
        buffer.append(group)
        buffer_bytes += group.tokens.nbytes + group.bitmaps.nbytes
        if buffer_bytes >= SLICE_BYTES:
            yield _to_record_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _to_record_batch(groups: list[Group]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group_id": np.array([group.members.min() for group in groups]),
            "members": list_array([group.members for group in groups]),
            "tokens": list_array([group.tokens for group in groups]),
            "bitmaps": [group.bitmaps.tobytes() for group in groups],
        }
    )


def _build_postings(
    group: Group, shared_tokens: pa.StructArray, threshold: JaccardThreshold
) -> pa.RecordBatch:
    frequency = np.ones(len(group.tokens), np.int64)
    frequency[shared_tokens.field("place").to_numpy()] = shared_tokens.field(
        "n_groups"
    ).to_numpy()
    frequency_order = np.argsort(frequency, kind="stable")
    min_size = np.full(len(frequency), group.sizes.max())
    max_reach = np.zeros(len(frequency))
    for mask, size in zip(group.masks(), group.sizes, strict=True):
        max_overlaps = np.arange(size, 0, -1)
        max_overlaps = max_overlaps[threshold.is_met(max_overlaps, size)]
        prefix = frequency_order[mask[frequency_order]][: len(max_overlaps)]
        min_size[prefix] = np.minimum(min_size[prefix], size)
        max_reach[prefix] = np.maximum(
            max_reach[prefix], threshold.reach(max_overlaps, size)
        )
    posting_indices = np.flatnonzero((max_reach > 0) & (frequency > 1))
    return pa.record_batch(
        {
            "token": group.tokens[posting_indices],
            "node": np.full(len(posting_indices), group.members.min()),
            "size": min_size[posting_indices],
            "reach": max_reach[posting_indices],
            "weight": np.full(len(posting_indices), len(group.members)),
        }
    )


def _are_linked(left: Group, right: Group, threshold: JaccardThreshold) -> bool:
    smaller, larger = sorted((left, right), key=lambda group: len(group.members))
    return any(
        len(larger.search(smaller.tokens[mask], threshold)) for mask in smaller.masks()
    )
