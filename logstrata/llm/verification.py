"""Exact Jaccard verification of candidate texts, partitioned into cells of bounded size.

Candidates are grouped by ``circle``. Each *probe* in a group must be compared with every other
member not already in its connected component. Pairs are never materialised as rows: each text is
shuffled to its cell once, and a cell emits only the edges of a spanning forest.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import (
    Ragged,
    bounded_slices,
    byte_lengths,
    ranges,
    run_start_mask,
)
from logstrata.llm.runtime import ship_library, materialize_table
from logstrata.llm.union_find import union_edges
from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import release

SHINGLES_PER_BLOCK = 500_000
# Above this many probe blocks, pruning a candidate group is cheaper than comparing it in full.
CROWDED_BLOCKS = 32
# Fixed overhead per member, in shingles, which also bounds the number of members per block.
_MEMBER_WEIGHT = 2_000
_BYTES_AT_ONCE = 60_000
_MEETINGS_AT_ONCE = 200_000
# A frequent shingle must reach both a minimum probe count and a minimum row frequency (1 in N).
_FREQUENT_PROBES, _FREQUENT_ONE_IN = 4, 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The ``shingles`` function and minimum Jaccard similarity (``percent``) for texts to match."""

    shingles: Callable[[pa.Array], Ragged]
    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text."""
        return self.shingles(texts).distinct()


@dataclass(frozen=True)
class Circles:
    """Materialised candidate groups, with block counts in ``layout`` for multi-cell groups.

    ``members`` has distinct rows of ``circle``, ``id``, ``size``, ``component`` and ``probe``.
    """

    members: DataFrame
    layout: LookupTable

    @classmethod
    def of(cls, members: DataFrame) -> "Circles":
        """Materialise the members and count each group's total blocks and probe blocks."""
        members = materialize_table(members).frame
        block_fraction = F.least(
            (F.col("size") + _MEMBER_WEIGHT) / SHINGLES_PER_BLOCK, F.lit(1)
        )
        block_counts_df = members.groupBy("circle").agg(
            F.ceil(F.sum(block_fraction)).alias("blocks"),
            F.ceil(F.sum(F.when(F.col("probe"), block_fraction))).alias("probe_blocks"),
        )
        return cls(
            members, materialize_table(block_counts_df.where(F.col("blocks") > 1))
        )

    @property
    def crowded(self) -> DataFrame:
        """Members and block counts of the groups with too many probes to compare in full."""
        return self.layout.join_to(self.members, ["circle"], salt("id")).where(
            _is_oversized()
        )

    def crowding(self) -> int:
        """Return the total number of probe blocks across oversized groups."""
        total_df = self.layout.frame.where(_is_oversized()).agg(F.sum("probe_blocks"))
        return self.layout.row_count and (total_df.first()[0] or 0)

    def release(self) -> None:
        """Release the scratch tables."""
        release(self.members, self.layout.frame)


def verify_candidates(
    candidate_groups: Circles, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges (``id``, ``other``) connecting the components of similar probe-member pairs."""
    spark = texts.sparkSession
    ship_library(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _assign_to_cells(candidate_groups)
        .join(texts, "id")
        .drop("id")
        .repartitionById(
            num_partitions, F.pmod("cell", F.lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_link_cells, likeness), "id long, other long")
    )


def group_equal_shingles(
    sets: Ragged, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal shingles within each cell, and a mask of group starts.

    Each set must be sorted, and the sets grouped by cell. Packing the cell's rank into the high
    bits of the sort key reduces the sort to a merge of each cell's sets. Falls back to a full sort
    if dropping the low bits causes a collision.
    """
    cell_ranks = np.cumsum(run_start_mask(cells), dtype=np.uint64)
    rank_bits = np.uint64(int(cell_ranks[-1]).bit_length())
    sort_keys = (sets.values >> rank_bits) | np.repeat(
        cell_ranks << (np.uint64(64) - rank_bits), sets.sizes
    )
    order = np.argsort(sort_keys, kind="stable")
    is_group_start = run_start_mask(sort_keys[order])
    if (run_start_mask(sets.values[order]) & ~is_group_start).any():
        order = np.lexsort((sets.values, sort_keys))
        is_group_start |= run_start_mask(sets.values[order])
    return order, is_group_start


def _is_oversized() -> Column:
    return F.col("probe_blocks") > CROWDED_BLOCKS


def _assign_to_cells(candidate_groups: Circles) -> DataFrame:
    """Assign members to cells, where each cell is a pair of blocks.

    Probes are confined to the first few blocks, so other members rarely need replicating. A group's
    cells get consecutive ids, so modulo partitioning spreads them across partitions.
    """
    probe_blocks = F.coalesce("probe_blocks", F.lit(1))
    total_blocks = F.coalesce("blocks", F.lit(1))
    is_probe = F.col("probe")
    block_id = F.pmod(
        F.xxhash64("id"), F.when(is_probe, probe_blocks).otherwise(total_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_probe, total_blocks).otherwise(probe_blocks) - 1
    )
    cell_offset = F.least(block_id, "partner") * total_blocks + F.greatest(
        block_id, "partner"
    )
    cell_id = F.shiftright(F.xxhash64("circle"), 1) + cell_offset
    return (
        candidate_groups.layout.join_to(
            candidate_groups.members, ["circle"], salt("id"), "left"
        )
        .withColumn("partner", F.explode(partner_blocks))
        .select(cell_id.alias("cell"), "id", "component", "probe")
    )


def _link_cells(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_cell(batches):
        component_ids = rows["component"].to_numpy()
        nodes = roots = component_ids[:0]
        for probe_indices, match_indices in _find_similar_pairs(rows, likeness):
            nodes, roots = union_edges(
                np.concatenate([nodes, component_ids[probe_indices]]),
                np.concatenate([roots, component_ids[match_indices]]),
            )
        yield pa.record_batch(
            {"id": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by cell into small batches without splitting any cell."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cell_starts = np.flatnonzero(run_start_mask(rows["cell"].to_numpy()))
        cell_bytes = np.add.reduceat(byte_lengths(rows["text"]), cell_starts)
        for cell_slice in bounded_slices(cell_bytes[:-1], _BYTES_AT_ONCE):
            yield rows[cell_starts[cell_slice.start] : cell_starts[cell_slice.stop]]
        pending = [rows[cell_starts[-1] :]]
    yield from pending


def _find_similar_pairs(
    rows: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs, counting shared shingles with an inverted index.

    Frequent shingles would dominate the posting list scans, so they are counted with bitsets
    instead, 64 at a time.
    """
    sets = likeness.sets(rows["text"])
    sizes, row_indices = sets.sizes, sets.owners
    order, is_group_start = group_equal_shingles(sets, rows["cell"].to_numpy())
    postings = Ragged(
        row_indices[order], np.append(np.flatnonzero(is_group_start), len(order))
    )
    shingle_ids = np.empty(len(order), np.int64)
    shingle_ids[order] = sorted_shingle_ids = np.cumsum(is_group_start) - 1

    spans_components = np.zeros(len(postings), bool)
    component_changed = (
        run_start_mask(rows["component"].to_numpy()[postings.values]) & ~is_group_start
    )
    spans_components[sorted_shingle_ids[np.flatnonzero(component_changed)]] = True
    shared_shingles = Ragged(shingle_ids, sets.offsets).where(
        spans_components[shingle_ids]
    )
    can_match = 100 * shared_shingles.sizes >= likeness.percent * np.maximum(sizes, 1)
    postings = postings.where(can_match[postings.values])
    probe_indices = np.flatnonzero(
        can_match & rows["probe"].to_numpy(zero_copy_only=False)
    )
    probe_shingles = shared_shingles.take(probe_indices)
    is_frequent = (
        np.bincount(probe_shingles.values, minlength=len(postings)) >= _FREQUENT_PROBES
    )
    is_frequent &= _FREQUENT_ONE_IN * postings.sizes >= len(sets)
    bitsets = _build_bitsets(postings.take(np.flatnonzero(is_frequent)), len(sets))
    posting_sizes = (postings.sizes * ~is_frequent)[probe_shingles.values]
    hits_per_probe = np.add.reduceat(posting_sizes, probe_shingles.offsets[:-1])

    for batch_slice in bounded_slices(
        hits_per_probe + len(sets) + bitsets.size, _MEETINGS_AT_ONCE
    ):
        span = slice(
            probe_shingles.offsets[batch_slice.start],
            probe_shingles.offsets[batch_slice.stop],
        )
        hits = postings.values[
            ranges(postings.offsets[probe_shingles.values[span]], posting_sizes[span])
        ]
        hits += np.repeat(
            np.arange(batch_slice.stop - batch_slice.start) * len(sets),
            hits_per_probe[batch_slice],
        )
        counts = (
            np.bitwise_count(bitsets[probe_indices[batch_slice], None] & bitsets)
            .sum(2, dtype=np.int64)
            .ravel()
        )
        counts += np.bincount(hits, minlength=len(counts))
        pairs = np.flatnonzero(counts)
        left = probe_indices[batch_slice][pairs // len(sets)]
        right = pairs % len(sets)
        overlap = counts[pairs]
        is_similar = 100 * overlap >= likeness.percent * (
            sizes[left] + sizes[right] - overlap
        )
        yield left[is_similar], right[is_similar]


def _build_bitsets(postings: Ragged, row_count: int) -> np.ndarray:
    """Build a bitset of the shingles each row contains, packed into 64-bit words."""
    has_shingle = np.zeros((row_count, 64 * math.ceil(len(postings) / 64)), bool)
    has_shingle[postings.values, postings.owners] = True
    return np.packbits(has_shingle, axis=1).view(np.uint64)
