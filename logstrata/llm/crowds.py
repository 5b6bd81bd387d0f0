"""Linear-time steps that shrink oversized candidate groups before pairwise comparison.

Neither reduces recall: splitting only finds matches earlier, and pruning only drops candidates
that cannot match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import Ragged
from logstrata.llm.runtime import sliced_arrow_udf, materialize_table
from logstrata.llm.verification import Circles, SimilarityConfig
from logstrata.operators.joins import salt, salted_join
from logstrata.sources.scratch import release

_SLICE_BYTES = 500_000
# Sizes within a size class differ by less than 0.5%, and there are at most a few thousand classes.
_CLASSES_PER_DOUBLING = 150


def split_oversized_groups(candidates: Circles, seed: int) -> Circles:
    """Split oversized candidate groups into random subgroups of about half a block each.

    Even in a loosely connected cluster of near-duplicates, nearly every member has a match among
    any hundred others.
    """
    block = F.pmod(F.xxhash64("id", F.lit(seed)), 2 * F.col("blocks"))
    subgroups = candidates.crowded.withColumn("circle", F.xxhash64("circle", block))
    return Circles.of(subgroups.select(candidates.members.columns))


def prune_candidates(
    candidates: Circles, texts: DataFrame, likeness: SimilarityConfig
) -> Circles:
    """Drop members of oversized groups that cannot reach the threshold with any other member.

    Texts that quote the same passage can inflate a group without being similar. A pair's overlap is
    bounded by the shingles either text shares with other components, which takes only one count.
    """
    size, shared = F.col("size"), F.col("shared")
    counts = _count_shared_shingles(candidates, texts, likeness)
    size_class_bounds = (
        counts.groupBy("circle", F.floor(F.log2(size) * _CLASSES_PER_DOUBLING))
        .agg(
            F.struct(F.min(size).alias("size"), F.max(shared).alias("shared")).alias(
                "partner"
            )
        )
        .groupBy("circle")
        .agg(F.collect_list("partner").alias("partners"))
    )

    def can_reach_threshold(partner: Column) -> Column:
        max_overlap = F.least(shared, partner["shared"])
        return 100 * max_overlap >= likeness.percent * (
            size + partner["size"] - max_overlap
        )

    join_keys = ["circle", "size", "shared"]
    with_bounds = salted_join(
        counts.select(join_keys).distinct(), size_class_bounds, ["circle"], salt(size)
    )
    prunable_keys = materialize_table(
        with_bounds.where(~F.exists("partners", can_reach_threshold)).select(join_keys)
    )
    prunable_members = prunable_keys.join_to(counts, join_keys, salt("id"))
    remaining = Circles.of(
        candidates.members.join(prunable_members, ["circle", "id"], "left_anti")
    )
    release(counts, prunable_keys.frame)
    return remaining


def _count_shared_shingles(
    candidates: Circles, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Count shingles for each member of an oversized group.

    ``size`` is the total, and ``shared`` counts those also found in another component of the group.
    """
    shingle_udf = sliced_arrow_udf(
        partial(_int64_shingle_sets, likeness), "array<long>", _SLICE_BYTES
    )
    member_texts = candidates.crowded.join(texts, "id")
    shingle = F.explode(shingle_udf("text")).alias("shingle")
    shingles = materialize_table(
        member_texts.select("circle", "id", "component", shingle)
    ).frame
    shared_flags = shingles.groupBy("circle", "shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    counts = materialize_table(
        salted_join(
            shingles,
            shared_flags.where("shared"),
            ["circle", "shingle"],
            salt("id"),
            "left",
        )
        .groupBy("circle", "id")
        .agg(F.count("*").alias("size"), F.count("shared").alias("shared"))
    )
    release(shingles)
    return counts.frame


def _int64_shingle_sets(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = likeness.sets(texts)
    return Ragged(shingle_sets.values.view(np.int64), shingle_sets.offsets).to_arrow()
