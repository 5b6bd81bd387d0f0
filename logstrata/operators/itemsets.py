"""Exact, Apriori-style frequent itemset mining for pairs and triples.

Three optimisations avoid enumerating every subset of a large basket. First, infrequent items are
pruned before baskets are built, and identical baskets are merged. Second, candidate generation
skips the largest baskets, since a frequent pair must also occur in enough smaller ones. Third, the
final count expands only candidate pairs, but covers baskets of all sizes, so it remains exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, basket_keys: Sequence[str], least_baskets: int, one_in: int
) -> DataFrame:
    """Find pairs and triples in at least ``least_baskets`` baskets with support >= ``1 / one_in``.

    ``basket_items`` has the ``basket_keys`` columns and a string ``item``. The result has the
    sorted ``items``, their count as ``baskets`` and their fraction of all baskets as ``support``.
    """
    basket_items = materialize(basket_items.select(*basket_keys, "item").distinct())
    total_baskets = basket_items.select(*basket_keys).distinct().count()
    min_count = max(least_baskets, math.ceil(total_baskets / one_in))
    baskets = materialize(_weighted_baskets(basket_items, basket_keys, min_count))
    candidates = LookupTable.stored(_generate_candidate_pairs(baskets, min_count))

    def extend_itemsets(df: DataFrame, item_col: str, how: str) -> DataFrame:
        """Explode ``items`` into ``item_col`` and filter it to that item's candidate partners."""
        exploded = df.withColumn(item_col, F.explode("items"))
        joined = candidates.renamed(item_col, "partners").join_to(
            exploded, [item_col], salt("items"), how
        )
        return joined.withColumn("items", F.array_intersect("partners", "items")).drop(
            "partners"
        )

    pairs = extend_itemsets(
        extend_itemsets(baskets, "first", "inner"), "second", "left"
    )
    third_items_or_null = F.array_append(
        F.coalesce("items", F.array()), F.lit(None).cast("string")
    )
    return (
        pairs.withColumn("third", F.explode(third_items_or_null))
        .groupBy("first", "second", "third")
        .agg(F.sum("count").alias("baskets"))
        .where(F.col("baskets") >= min_count)
        .select(
            F.array_compact(F.array("first", "second", "third")).alias("items"),
            "baskets",
            F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
        )
    )


def _weighted_baskets(
    basket_items: DataFrame, basket_keys: Sequence[str], min_count: int
) -> DataFrame:
    """Return each distinct array of frequent ``items`` with its basket ``count``.

    Array length is bounded: at most ``one_in`` times the mean basket size items can be frequent.
    """
    frequent = (
        basket_items.groupBy("item")
        .count()
        .where(F.col("count") >= min_count)
        .select("item")
    )
    return (
        LookupTable.stored(frequent)
        .join_to(basket_items, ["item"], salt(*basket_keys))
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items")
        .count()
    )


def _generate_candidate_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """For each ``item``, list the ``partners`` that sort after it and may form a frequent pair.

    The largest baskets, up to half of ``min_count``, are skipped and assumed to contain every pair.
    """
    size_counts = baskets.groupBy(F.size("items").alias("width")).agg(F.sum("count"))
    skipped_count = max_size = 0
    for max_size, count in sorted(size_counts.collect(), reverse=True):
        if skipped_count + count > min_count // 2:
            break
        skipped_count += count
    following_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        baskets.where(F.size("items") <= max_size)
        .select("*", F.posexplode("items").alias("place", "item"))
        .withColumn("partner", F.explode(following_items))
        .groupBy("item", "partner")
        .agg(F.sum("count").alias("baskets"))
        .where(F.col("baskets") + skipped_count >= min_count)
        .groupBy("item")
        .agg(F.collect_list("partner").alias("partners"))
    )
