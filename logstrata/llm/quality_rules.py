"""Quality rules with adaptive thresholds per language and source, using only SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm import quantile_sketch
from logstrata.llm.corpus import (
    null_to_empty,
    read_documents,
    unique_column_name,
    with_struct_fields,
)
from logstrata.llm.expressions import has_word, let, split_into_lines, split_into_words
from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import materialize, release

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP_SIZE = 100
# Tukey's fence for extreme outliers, in interquartile ranges.
IQR_MULTIPLIER = 3.0


@dataclass(frozen=True)
class Metric:
    """A ratio of two counts, checked for high outliers per group, and low ones if ``two_sided``.

    ``tolerance`` is the minimum margin between a quartile and its outlier bound. Without it, a
    group in which almost no text has symbols would reject a text for containing just one.
    """

    name: str
    count: str
    per: str
    tolerance: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio; null for a text without words."""
        return F.try_divide(self.count, self.per)


METRICS = (
    Metric("word_length", "word_chars", "n_words", 1.5, two_sided=True),
    Metric("symbols", "n_symbols", "n_words", 0.1),
    Metric("capitals", "n_capitals", "word_chars", 0.3),
    Metric("repeated_lines", "n_dup_lines", "n_lines", 0.5),
    Metric("repeated_words", "n_repeat_words", "n_words", 0.4),
)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full text, all 0 if it is null or empty.

    ``n_words`` counts words delimited by ASCII whitespace and ``word_chars`` their code points;
    ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals`` uppercase letters; ``n_lines`` counts
    non-blank lines and ``n_dup_lines`` those that duplicate an earlier one; ``n_repeat_words``
    counts words in trigrams that occur more than once in the text.
    """
    text = null_to_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split_into_lines(text), has_word)
    return with_struct_fields(
        docs,
        let(
            split_into_words(text),
            lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
        ),
    )


def sketch_metrics(
    text_counts: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Sketch quantiles of :func:`with_text_counts` rows per ``lang``, ``source`` and ``metric``."""
    values = F.create_map(*(part for m in metrics for part in (F.lit(m.name), m.value)))
    long_form = text_counts.select(
        "lang", "source", F.explode(values).alias("metric", "value")
    )
    return quantile_sketch.build_sketch(
        long_form, ["lang", "source", "metric"], "value"
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    min_group_size: int = MIN_GROUP_SIZE,
) -> LookupTable:
    """Compute ``<metric>_low`` and ``<metric>_high`` for each (language, source) ``group``.

    A group with fewer than ``min_group_size`` texts is too small for reliable quartiles, so it
    falls back to the thresholds from its language's merged sketches.
    """
    group = _group("lang", "source")
    scopes = F.posexplode(F.array(_group("lang"), group)).alias("detail", "scope")
    scoped_sketches = materialize(sketches.select("*", group.alias("group"), scopes))
    keys = ["scope", "metric"]
    quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge_sketches(scoped_sketches, keys),
        keys,
        {"lower": 0.25, "upper": 0.75},
    )
    bounds = {
        name: bound
        for metric in metrics
        for name, bound in _outlier_bounds(metric).items()
    }
    scope_thresholds = LookupTable.stored(
        quartiles.groupBy("scope").agg(
            F.max("count").alias("texts"),
            *(F.max(b).alias(name) for name, b in bounds.items()),
        )
    )
    candidate_scopes = scoped_sketches.select("group", "detail", "scope").distinct()
    thresholds = LookupTable.stored(
        scope_thresholds.join_to(candidate_scopes, ["scope"], salt("group"))
        .where((F.col("detail") == 0) | (F.col("texts") >= min_group_size))
        .groupBy("group")
        .agg(*(F.max_by(name, "detail").alias(name) for name in bounds))
    )
    release(scoped_sketches, scope_thresholds.frame)
    return thresholds


def apply_rules(
    text_counts: DataFrame, thresholds: LookupTable, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``outlying`` (the names of out-of-range metrics).

    Short or highly repetitive text fails the base rules, as does null or empty text. Other rows
    are kept unless a metric is outside its group's thresholds, which are inclusive. A null language
    or source is a valid group key, and a group without thresholds has no outliers. Every row is
    evaluated and counted, regardless of ids or duplicates. Empty input returns no rows.
    """
    aliases = {
        name: unique_column_name(text_counts, name) for name in thresholds.frame.columns
    }
    keyed = text_counts.withColumn(aliases["group"], _group("lang", "source"))
    joined = thresholds.renamed(*aliases.values()).join_to(
        keyed, [aliases["group"]], salt("doc_id", "word_chars"), "left"
    )

    def flag_outlier(metric: Metric) -> Column:
        low, high = (
            F.col(aliases[f"{metric.name}_{side}"]) for side in ("low", "high")
        )
        return F.when(~metric.value.between(low, high), metric.name)

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    outlier_metrics = F.array_compact(F.array(*map(flag_outlier, metrics)))
    passed = ~base_failed & (F.size(outlier_metrics) == 0)
    result_columns = {
        "base_failed": base_failed,
        "kept": passed,
        "outlying": outlier_metrics,
    }
    return joined.withColumns(result_columns).drop(*aliases.values())


def filter_by_quality_rules(
    docs: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return rows that pass :func:`apply_rules`, unchanged. Text is read twice, not shuffled."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang", "source")
    text_counts = with_text_counts(rows)
    thresholds = compute_adaptive_thresholds(
        sketch_metrics(text_counts, metrics), metrics
    )
    evaluated = apply_rules(text_counts, thresholds, metrics)
    # A filter would be pushed down below the counts and recompute them for every reference.
    return evaluated.select(F.inline(F.when(F.col("kept"), F.array("row"))))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and rule results, using thresholds per language and source."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    text_counts = materialize(with_text_counts(docs).drop("text"))
    return apply_rules(
        text_counts, compute_adaptive_thresholds(sketch_metrics(text_counts))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", F.array_join("outlying", ",").alias("outlying")),
    )


def _group(*columns: str) -> Column:
    return F.to_json(F.array(*(F.col(column).cast("string") for column in columns)))


def _outlier_bounds(metric: Metric) -> dict[str, Column]:
    q1, q3 = F.col("lower"), F.col("upper")
    margin = F.greatest(IQR_MULTIPLIER * (q3 - q1), F.lit(metric.tolerance))
    matches_metric = F.col("metric") == metric.name
    return {
        f"{metric.name}_low": F.when(
            matches_metric, q1 - margin if metric.two_sided else 0.0
        ),
        f"{metric.name}_high": F.when(matches_metric, q3 + margin),
    }


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count words in repeated trigrams, sorting to find duplicates without comparing all pairs."""

    def build_trigram(word: Column, start: Column) -> Column:
        trigram = F.concat_ws(" ", word, words[start + 1], words[start + 2])
        return F.struct(trigram.alias("run"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(trigrams, i - 1)
            following = F.get(trigrams, i + 1)
            return (trigram["run"] == previous["run"]) | (
                trigram["run"] == following["run"]
            )

        starts = F.filter(trigrams, is_duplicate)["at"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.sort_array(F.transform(start_words, build_trigram)), count_covered_words
    )
