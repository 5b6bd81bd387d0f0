"""Fuzzy line deduplication: keep the first occurrence of identical or similar lines in a corpus."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.arrays import Ragged
from logstrata.llm.banding import find_similar_components
from logstrata.llm.corpus import (
    document_key,
    read_documents,
    unique_column_name,
    with_text,
)
from logstrata.llm.expressions import has_word, let, split_into_lines
from logstrata.llm.runtime import with_join_hint, sliced_arrow_udf, materialize_table
from logstrata.llm.signatures import band_keys, character_shingles, minhash
from logstrata.llm.verification import SimilarityConfig
from logstrata.operators.joins import LookupTable
from logstrata.sources.scratch import release

# Small enough to keep the shingles in the CPU cache across all hash functions.
_SLICE_BYTES = 80_000


@dataclass(frozen=True)
class LineDedupConfig:
    """Line matching settings. ``percent`` is the minimum Jaccard similarity of character shingles.

    With 16 bands of 5 slots, 99.8% of the pairs at exactly 80% share a bucket, and 99.99% at 85%.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 16
    slots_per_band: int = 5

    @property
    def likeness(self) -> SimilarityConfig:
        """Similarity settings for exact verification of candidate pairs."""
        return SimilarityConfig(
            partial(character_shingles, width=self.shingle_chars), self.percent
        )


def dedup_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from documents and add ``n_lines`` and ``n_lines_removed``.

    Matching lines form connected components, within and across documents. Only the first line of
    each, by ``doc_id`` and position, is kept. Lines are compared without truncation, and blank
    lines are always kept. Null text stays null and has no lines; text that loses all its lines
    becomes empty. Rows with the same id and text count as one document. Different texts with the
    same id are ordered by hash, and null ids sort last. Empty input returns no rows.
    """
    split_docs, lines_col, kept_col = _with_kept_lines(docs, rule)
    num_lines, num_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in (lines_col, kept_col)
    )
    counts = {"n_lines": num_lines, "n_lines_removed": num_lines - num_kept}
    return (
        with_text(split_docs, F.array_join(kept_col, "\n"))
        .withColumns(counts)
        .drop(lines_col, kept_col)
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate like :func:`dedup_lines`, but add no columns and drop documents left blank."""
    split_docs, lines_col, kept_col = _with_kept_lines(docs, rule)
    return (
        with_text(split_docs, F.array_join(kept_col, "\n"))
        .drop(lines_col, kept_col)
        .where(has_word(F.col("text")))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and remove lines that are exact or near duplicates of earlier lines."""
    return dedup_lines(read_documents(spark, data_dir))


def _with_kept_lines(
    docs: DataFrame, rule: LineDedupConfig
) -> tuple[DataFrame, str, str]:
    """Return distinct documents and the names of two added columns: all lines and kept lines."""
    key_col, indices_col, lines_col, kept_col = (
        unique_column_name(docs, n) for n in ("key", "numbers", "lines", "kept")
    )
    first_occurrences = _first_occurrence_lines(docs, rule).toDF(key_col, indices_col)

    def select_kept_lines(all_lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(all_lines, lambda line, idx: F.when(~has_word(line), idx))
        )
        kept_indices = F.sort_array(
            F.concat(F.coalesce(indices_col, F.array()), blank_indices)
        )
        return F.transform(kept_indices, lambda idx: F.get(all_lines, idx))

    split_docs = (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(first_occurrences.hint("merge"), key_col, "left")
        .withColumn(lines_col, split_into_lines(F.col("text")))
        .withColumn(kept_col, let(F.col(lines_col), select_kept_lines))
    )
    return split_docs.drop(key_col, indices_col), lines_col, kept_col


def _first_occurrence_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return, per document ``key``, the ``numbers`` of lines that come first in their component.

    Identical lines are aggregated before the shuffle, so frequent lines don't cause skew.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    bands_udf = sliced_arrow_udf(
        partial(_compute_lsh_bands, rule), "binary", _SLICE_BYTES
    )
    distinct_lines = materialize_table(
        keyed_docs.select(
            "key",
            F.posexplode(split_into_lines(F.col("text"))).alias("line_no", "line"),
        )
        .where(has_word(F.col("line")))
        .groupBy(F.xxhash64("line"), "line")
        .agg(F.min(F.struct("key", "line_no")).alias("place"))
        .select(
            "place",
            F.octet_length("line").alias("size"),
            bands_udf("line").alias("bands"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )

    def fetch_texts(ids: LookupTable) -> DataFrame:
        requested = (
            distinct_lines.frame.join(with_join_hint(ids), "id")
            .groupBy("place.key")
            .agg(F.collect_list(F.struct("id", "place.line_no")).alias("wanted"))
        )

        def select_requested_lines(all_lines: Column) -> Column:
            texts = F.transform("wanted.line_no", lambda idx: F.get(all_lines, idx))
            return F.arrays_zip("wanted.id", texts)

        # Size estimate: at most one row per id, each less than twice as wide as an id row.
        matched_docs = keyed_docs.join(
            with_join_hint(LookupTable(requested, ids.row_count, 2 * ids.size)), "key"
        )
        line_texts = matched_docs.select(
            F.inline(let(split_into_lines(F.col("text")), select_requested_lines))
        )
        return line_texts.toDF("id", "text").distinct()

    components = find_similar_components(distinct_lines, fetch_texts, rule.likeness)
    labelled = distinct_lines.frame.join(with_join_hint(components), "id", "left")
    is_singleton = F.col("component").isNull()
    representatives = (
        labelled.where(~is_singleton)
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    # A document's lines are spread across all tasks, so repartition before collecting them into lists.
    first_occurrences = materialize_table(
        labelled.where(is_singleton)
        .select("place")
        .union(representatives.select("place"))
        .select("place.key.*", "place.line_no")
        .repartition("rank", "content")
        .groupBy("rank", "content")
        .agg(F.collect_list("line_no").alias("numbers"))
        .select(F.struct("rank", "content").alias("key"), "numbers")
    )
    release(distinct_lines.frame, components.frame)
    return first_occurrences.frame


def _compute_lsh_bands(rule: LineDedupConfig, lines: pa.Array) -> pa.Array:
    shingles = character_shingles(lines, rule.shingle_chars)
    keys = band_keys(minhash(shingles, rule.bands * rule.slots_per_band), rule.bands)
    return Ragged.of_lists(keys).to_bytes()
