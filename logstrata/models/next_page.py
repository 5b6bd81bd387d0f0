"""Propose pages to prefetch using a first-order Markov model smoothed with a popularity prior."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions import times
from logstrata.operators.joins import LookupTable, salt
from logstrata.reports.visits import get_page_transitions
from logstrata.sources.scratch import materialize, materialize_with_metrics
from logstrata.sources.tables import read_requests
from logstrata.website import SHOP, Website

log = logging.getLogger(__name__)

# Weight of the popularity prior, as a pseudo-count of transitions from the source page.
_PRIOR_TRANSITIONS = 10


class PrefetchResult(NamedTuple):
    """Proposals, and the test transitions covered by the model and by the popularity baseline."""

    proposals: DataFrame
    test_moves: int
    covered: int
    covered_by_popular: int


def propose_next_pages(
    requests: DataFrame, top_k: int = 3, test_days: int = 7, site: Website = SHOP
) -> PrefetchResult:
    """Train on page transitions, holding out the last ``test_days`` days for evaluation."""
    last_day = requests.agg(F.to_date(F.max("datetime"))).scalar()
    is_test = (
        F.datediff(last_day, F.to_date(times.from_epoch_seconds("to_second")))
        < test_days
    )
    transitions, metrics = materialize_with_metrics(
        get_page_transitions(requests, site)
        .where(F.col("from_page") != F.col("to_page"))
        .select("from_page", "to_page", is_test)
        .toDF("page", "next_page", "is_test")
        .groupBy("page", "next_page")
        .agg(
            F.count_if(~F.col("is_test")).alias("train"),
            F.count_if("is_test").alias("test"),
        ),
        train=F.sum("train"),
    )
    train_df = transitions.where(F.col("train") > 0).drop("test")
    popularity = LookupTable.stored(
        train_df.groupBy("next_page").agg(
            (F.sum("train") / (metrics["train"] or 1)).alias("share")
        )
    )
    # Take one extra, since a page is excluded from its own proposals.
    top_rows = popularity.frame.orderBy(F.desc("share"), "next_page").take(top_k + 1)
    top_pages = [row.next_page for row in top_rows]
    proposals = materialize(_top_k_next_pages(train_df, popularity, top_pages, top_k))
    return PrefetchResult(
        proposals, *_coverage_counts(transitions, proposals, top_pages[:top_k])
    )


def _top_k_next_pages(
    train_df: DataFrame, popularity: LookupTable, top_pages: list[str], top_k: int
) -> DataFrame:
    """Return the ``top_k`` next pages for each page.

    Unseen transitions are scored on popularity alone, so only ``top_pages`` are added as fallbacks.
    """
    fallback = F.explode(F.lit(top_pages).cast("array<string>")).alias("next_page")
    candidates = (
        train_df.union(
            train_df.select("page").distinct().select("page", fallback, F.lit(0))
        )
        .where(F.col("page") != F.col("next_page"))
        .groupBy("page", "next_page")
        .agg(F.sum("train").alias("train"))
    )
    score = F.col("train") + _PRIOR_TRANSITIONS * F.col("share")
    rank_window = Window.partitionBy("page").orderBy(score.desc(), "next_page")
    return (
        popularity.join_to(candidates, ["next_page"], salt("page"))
        .select("page", F.row_number().over(rank_window).alias("rank_no"), "next_page")
        .where(F.col("rank_no") <= top_k)
    )


def _coverage_counts(
    transitions: DataFrame, proposals: DataFrame, top_pages: list[str]
) -> list[int]:
    """Count test transitions from pages seen in training: total, model hits and baseline hits."""
    filters = {
        "all": F.lit(True),
        "proposed": F.col("rank_no").isNotNull(),
        "popular": F.col("next_page").isin(top_pages),
    }
    test_counts = (
        F.sum(F.when(cond, F.col("test"))).alias(name) for name, cond in filters.items()
    )
    totals = (
        transitions.join(proposals, ["page", "next_page"], "left")
        .groupBy("page")
        .agg(F.sum("train").alias("train"), *test_counts)
        .where(F.col("train") > 0)
        .agg(*map(F.sum, filters))
    )
    return [total or 0 for total in totals.first()]


def next_page_model(
    spark: SparkSession, data_dir: str, site: Website = SHOP
) -> DataFrame:
    """Propose three pages to prefetch from each page, and log their coverage on the latest week."""
    proposals, test_count, *covered = propose_next_pages(
        read_requests(spark, data_dir), site=site
    )
    log.info(
        "of %d test moves the model covers %.1f%%, the most popular pages %.1f%%",
        test_count,
        *(100 * count / max(test_count, 1) for count in covered),
    )
    return proposals
