"""Rank client hours with unsupervised anomaly detection.

The baseline is one histogram per feature over all client hours (based on Goldstein and Dengel's
histogram-based outlier score). An hour's surprisal for a feature is the negative log of the
relative frequency of hours as extreme, and its anomaly score is the sum of its surprisals. The
histograms have a fixed number of bins, so the model stays small at any scale.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.operators.hourly import count_per_device
from logstrata.operators.joins import LookupTable, salt
from logstrata.operators.sessions import client_events
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import read_requests

_BINS_PER_DOUBLING = 4
_BANDS_PER_UNIT = 4
_TIME_OF_DAY = "time of day"


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin index for a per-device report row; counts use log-scale bins."""
    get, post, head = map(F.col, ("no_get", "no_post", "no_head"))
    counts = {
        "GET requests": get,
        "POST requests": post,
        "HEAD requests": head,
        "other methods": F.col("count_of_records") - get - post - head,
    }
    bins = {
        name: F.floor(F.log2(count + 1) * _BINS_PER_DOUBLING)
        for name, count in counts.items()
    }
    return bins | {_TIME_OF_DAY: F.substring_index("day_hour", " ", -1).cast("long")}


def fit_bin_surprisals(per_device: DataFrame) -> dict[str, list[float]]:
    """Compute per-bin surprisals, from the upper tail for counts and frequency for time of day."""
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    bins = _feature_bins()
    binned = per_device.select(*(value.alias(name) for name, value in bins.items()))
    counts = (
        binned.unpivot([], list(bins), "trait", "bin").groupBy("trait", "bin").count()
    )
    for feature, bin_index, count in counts.collect():
        histograms[feature][bin_index] = count

    def compute_surprisals(feature: str) -> list[float]:
        histogram = histograms[feature]
        sizes = [
            histogram.get(bin_index, 0)
            for bin_index in range(max(histogram, default=0) + 2)
        ]
        freqs = (
            sizes
            if feature == _TIME_OF_DAY
            else [sum(sizes[n:]) for n in range(len(sizes))]
        )
        return [math.log((max(freqs) + 1) / (count + 1)) for count in freqs]

    return {feature: compute_surprisals(feature) for feature in bins}


def score_hours(per_device: DataFrame, surprisals: dict[str, list[float]]) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason``, the feature that contributes most to the score."""
    scores = {
        feature: F.lit(surprisals[feature])[
            F.least(bin_index, F.lit(len(surprisals[feature]) - 1))
        ]
        for feature, bin_index in _feature_bins().items()
    }
    reasons = (
        F.struct(score, F.lit(feature).alias("trait"))
        for feature, score in scores.items()
    )
    return per_device.withColumns(
        {
            "anomaly_score": sum(scores.values()),
            "main_reason": F.greatest(*reasons)["trait"],
        }
    )


def rank_scores(scored: DataFrame) -> DataFrame:
    """Return ``rank_no`` per distinct ``anomaly_score``: 1 plus the number of higher-scoring rows.

    The ranking window is partitioned into narrow score bands. Only the band totals are collected to
    the driver, and since scores are sums of logarithms, there are at most a thousand of them.
    """
    band = F.floor(F.col("anomaly_score") * _BANDS_PER_UNIT)
    counts = scored.groupBy("anomaly_score").count()
    totals = dict(counts.groupBy(band).agg(F.sum("count")).collect())
    bands = range(max(totals, default=0) + 1)
    offsets = [
        sum(total for other, total in totals.items() if other > index)
        for index in bands
    ]
    running_count = F.sum("count").over(
        Window.partitionBy(band).orderBy(F.desc("anomaly_score"))
    )
    rank = F.lit(offsets)[band] + running_count - F.col("count") + 1
    return counts.select("anomaly_score", rank.alias("rank_no"))


def rank_client_hours(requests: DataFrame) -> DataFrame:
    """Score and rank every client hour. Rank 1 is the most anomalous, and ties share a rank."""
    per_device = materialize(count_per_device(client_events(requests)))
    scored = score_hours(per_device, fit_bin_surprisals(per_device))
    ranks = LookupTable.stored(rank_scores(scored))
    ranked = ranks.join_to(scored, ["anomaly_score"], salt("day_hour", "client_ip"))
    return ranked.select("rank_no", *scored.columns)


def unusual_client_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of hourly client behaviour and rank all client hours by anomaly score."""
    return rank_client_hours(read_requests(spark, data_dir))
