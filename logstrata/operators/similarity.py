"""Find a near-duplicate for each set using MinHash LSH and exact Jaccard verification.

Sets that agree on a band of their MinHash signature share a bucket. Each set needs only one match,
so it is first compared with a small sample of its bucket. Only unmatched sets move on to larger
samples, until the bucket is exhausted. This keeps the cost of a large group of duplicates linear
rather than quadratic.

A bucket can also be large just because its sets share frequent items, such as the style sheets
that every visitor to a site requests. These buckets are split by rare items, and candidate pairs
are pruned by size and bitmap filters before any item-level join. None of these filters drops a
true match.
"""

import itertools
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialized,
    release,
)

# The probability that two sets share a bucket is 99.8% at similarity 0.8, and 1.4% at 0.3.
BANDS = 20
HASHES_PER_BAND = 6

# Number of sets per bucket that a set is compared with in the first pass. Larger buckets are split.
FIRST_CELL = 4
_CELL_GROWTH = 8
# Larger cells are split into tiles of about this many sets, each with its own join key.
TILE = 256
_BITMAP = [f"bits{word}" for word in range(8)]
_CLASSES_PER_DOUBLING, _LANES_PER_CLASS = 4, 256
# Floating-point tolerance, so that a pair exactly at the threshold is not rejected.
_MARGIN = 1e-9


def find_similar_sets(
    members: DataFrame, least_similarity: float, min_size: int
) -> DataFrame:
    """Return a near-duplicate (``twin``) and its Jaccard ``similarity`` for each matched ``owner``.

    Owners with fewer than ``min_size`` distinct ``item`` values are ignored. The LSH bands are
    tuned for a ``least_similarity`` of 0.8 or more; recall drops at lower thresholds.
    """
    # Co-locate each owner's items so its wide signature is shuffled once rather than per item.
    members = materialize(
        members.select("owner", "item").distinct().hint("rebalance", "owner")
    )
    signatures = materialize(_build_set_signatures(members, min_size))
    matches: list[DataFrame] = []

    def search(
        probes: DataFrame, buckets: DataFrame, sizes: Iterable[int]
    ) -> DataFrame | None:
        """Append to ``matches``; return unmatched probes with candidates left to check, or None."""
        for cell_size in sizes:
            pairs = LookupTable.stored(
                _generate_candidate_pairs(probes, buckets, cell_size, least_similarity)
            )
            matches.append(
                materialize(best_confirmed(pairs, members, least_similarity))
            )
            release(pairs.frame)
            pending = probes.where(F.col("crowd") > cell_size)
            probes, metrics = materialize_with_metrics(
                pending.join(matches[-1], "owner", "left_anti")
            )
            if not metrics["rows"]:
                return None
        return probes

    band_entries = signatures.selectExpr(
        "owner", "explode(buckets) AS bucket", "size AS rest"
    )
    buckets = _find_colliding_buckets(band_entries, signatures)
    if (unmatched := search(buckets, buckets, [FIRST_CELL])) is not None:
        large_buckets = buckets.where(F.col("crowd") > FIRST_CELL)
        sub_buckets = _find_colliding_buckets(
            _apply_prefix_filter(large_buckets, members, least_similarity), signatures
        )
        cell_sizes = (FIRST_CELL * _CELL_GROWTH**step for step in itertools.count(1))
        search(
            sub_buckets.join(unmatched, "owner", "left_semi"), sub_buckets, cell_sizes
        )
        release(sub_buckets)
    release(members, signatures, buckets)
    return reduce(DataFrame.union, matches)


def _build_set_signatures(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each ``owner``'s set ``size``, LSH ``buckets`` and XOR bitmap of item hashes."""
    seeds = [
        range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        for band in range(BANDS)
    ]
    bands = (
        F.xxhash64(*(F.expr(f"min(xxhash64(code, {n}))") for n in band))
        for band in seeds
    )
    bit_mask = "shiftleft(1L, int(code & 63))"
    xor_template = (
        f"bit_xor(if(pmod(code >> 6, {len(_BITMAP)}) = {{}}, {bit_mask}, 0L))"
    )
    bitmap = (
        F.expr(xor_template.format(word)).alias(name)
        for word, name in enumerate(_BITMAP)
    )
    return (
        members.withColumn("code", F.xxhash64("item"))
        .groupBy("owner")
        .agg(F.count("*").alias("size"), F.array(*bands).alias("buckets"), *bitmap)
        .where(F.col("size") >= min_size)
    )


def _apply_prefix_filter(
    entries: DataFrame, members: DataFrame, least_similarity: float
) -> DataFrame:
    """Split each bucket by its owners' rarest items (prefix filtering, Chaudhuri et al.).

    The threshold bounds how many of a set's items a match can lack. With items ordered rarest
    first, prefixes one item longer than that bound must therefore overlap. Items are ordered by a
    bounded number of frequency classes, so no set has to be sorted in a single task. ``rest``
    counts the set's items in the current class and all later ones.
    """
    owner_items = members.join(entries, "owner", "left_semi")
    frequency_offset = (
        F.floor(F.log2("count") * _CLASSES_PER_DOUBLING) * _LANES_PER_CLASS
    )
    item_class = frequency_offset + F.pmod(F.xxhash64("item"), F.lit(_LANES_PER_CLASS))
    item_counts = LookupTable.stored(owner_items.groupBy("item").count())
    classified_items = materialize(
        item_counts.join_to(owner_items, ["item"], salt("owner")).withColumn(
            "class", item_class
        )
    )
    owner_window = Window.partitionBy("owner")
    prefix_classes = LookupTable.stored(
        classified_items.groupBy("owner", "class")
        .agg(F.count("*").alias("items"))
        .withColumn("rest", F.sum("items").over(owner_window.orderBy(F.desc("class"))))
        .withColumn("share", F.col("rest") / F.sum("items").over(owner_window))
        .where(F.col("share") >= least_similarity - _MARGIN)
        .select("owner", "class", "rest")
    )
    prefixes = prefix_classes.join_to(
        classified_items, ["owner", "class"], salt("item")
    )
    bucket = F.xxhash64("bucket", "item").alias("bucket")
    return (
        entries.select("owner", "bucket")
        .join(prefixes, "owner")
        .select("owner", bucket, "rest")
    )


def _find_colliding_buckets(entries: DataFrame, signatures: DataFrame) -> DataFrame:
    """Keep entries whose bucket size (``crowd``) is at least two, and join their set summaries."""
    with materialized(entries) as entries_df:
        counts = (
            entries_df.groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
            .where("crowd > 1")
        )
        collisions = LookupTable.stored(counts).join_to(
            entries_df, ["bucket"], salt("owner")
        )
        return materialize(collisions.join(signatures.drop("buckets"), "owner"))


def _generate_candidate_pairs(
    probes: DataFrame, buckets: DataFrame, cell_size: int, least_similarity: float
) -> DataFrame:
    """Split buckets into cells of about ``cell_size``; pair probes with candidates in each cell."""
    cell = F.pmod(F.xxhash64("owner"), F.ceil(F.col("crowd") / cell_size)).alias("cell")
    num_tiles = F.ceil(F.least("crowd", F.lit(cell_size)) / TILE)
    summary = F.struct("owner", "size", "rest", *_BITMAP)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    tile_id = F.pmod(F.hash("owner"), num_tiles)
    candidates = buckets.select(
        "bucket", cell, tile_id.alias("tile"), summary.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return (
        probes.select("bucket", cell, all_tile_ids.alias("tile"), summary.alias("a"))
        .join(candidates, ["bucket", "cell", "tile"])
        .where(
            (a["owner"] != b["owner"])
            & _passes_similarity_bounds(a, b, least_similarity)
        )
        .select(a["owner"], b["owner"], a["size"] + b["size"])
        .toDF("owner", "twin", "sizes")
        .distinct()
    )


def _passes_similarity_bounds(a: Column, b: Column, least_similarity: float) -> Column:
    """Check whether the upper bound on a pair's Jaccard similarity meets the threshold.

    The overlap cannot exceed the items remaining from the first common item onward, and each
    differing bitmap bit implies at least one item that the sets do not share.
    """
    total_size = a["size"] + b["size"]
    hamming_distance = sum(F.bit_count(a[word].bitwiseXOR(b[word])) for word in _BITMAP)
    max_overlap = F.least(a["rest"], b["rest"], (total_size - hamming_distance) / 2)
    return max_overlap / (total_size - max_overlap) >= least_similarity - _MARGIN


def best_confirmed(
    pairs: LookupTable, members: DataFrame, least_similarity: float
) -> DataFrame:
    """Return each owner's best candidate whose exact Jaccard similarity meets the threshold.

    Intersections are counted with joins, so no set has to fit in a single task.
    """
    overlap = F.col("count")
    return (
        pairs.join_to(members, ["owner"], salt("item"))
        .join(members.toDF("twin", "item"), ["twin", "item"], "left_semi")
        .groupBy("owner", "twin", "sizes")
        .count()
        .withColumn("similarity", overlap / (F.col("sizes") - overlap))
        .where(F.col("similarity") >= least_similarity)
        .groupBy("owner")
        .agg(F.max(F.struct("similarity", "twin")).alias("best"))
        .select("owner", "best.twin", "best.similarity")
    )
