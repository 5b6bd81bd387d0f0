"""Find near-duplicate documents with SuperMinHash, LSH, exact verification and union-find."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.banding import find_similar_components
from logstrata.llm.corpus import (
    document_key,
    null_to_empty,
    read_documents,
    unique_column_name,
)
from logstrata.llm.runtime import with_join_hint, sliced_arrow_udf, materialize_table
from logstrata.llm.signatures import band_keys, superminhash, word_shingles
from logstrata.llm.verification import SimilarityConfig
from logstrata.operators.joins import LookupTable, salt
from logstrata.sources.scratch import release

_SKETCH_SCHEMA = "struct<size: long, digest: binary, bands: array<long>>"
_SLICE_BYTES = 500_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Document matching settings. ``percent`` is the minimum Jaccard similarity of word shingles.

    With 32 bands of 5 slots, the false negative rate at exactly 80% is three in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    slots_per_band: int = 5

    @property
    def likeness(self) -> SimilarityConfig:
        """Similarity settings for exact verification of candidate pairs."""
        return SimilarityConfig(
            partial(word_shingles, width=self.shingle_words), self.percent
        )


def group_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component and identifies the kept document.
    Text shorter than the shingle width yields one shingle; null or blank text yields none and never
    matches. Texts are compared without truncation. Rows with the same id and text count as one
    document. Different texts with the same id are evaluated separately, with ties broken by hash.
    Null ids sort last. Empty input returns no rows.
    """
    return _assign_components(docs, rule).drop("key")


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`group_near_duplicates`."""
    key_col = unique_column_name(docs, "key")
    kept_keys = (
        _assign_components(docs, rule).where("kept").select(F.col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(kept_keys.hint("merge"), key_col, "left_semi").drop(
        key_col
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% similarity of four-word shingles; mark each group's first as kept."""
    return group_near_duplicates(
        read_documents(spark, data_dir), NearDedupConfig(shingle_words=4)
    )


def _assign_components(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Assign documents to components, comparing only the first document per distinct shingle set."""
    keyed_docs = docs.select(
        document_key().alias("key"), "doc_id", null_to_empty().alias("text")
    )
    sketch = sliced_arrow_udf(
        partial(_compute_sketches, rule), _SKETCH_SCHEMA, _SLICE_BYTES
    )("text").alias("sketch")
    with_sketch = keyed_docs.select("key", "doc_id", sketch)
    sketches = materialize_table(with_sketch.select("key", "doc_id", "sketch.*")).frame
    distinct_sketches = materialize_table(
        sketches.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min(F.struct("key", "doc_id")).alias("first"),
            F.first("bands").alias("bands"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )

    def fetch_texts(ids: LookupTable) -> DataFrame:
        requested = distinct_sketches.frame.join(with_join_hint(ids), "id").select(
            "id", "first.key"
        )
        # Size estimate: one row per id, each less than twice as wide as an id row.
        matched_docs = keyed_docs.join(
            with_join_hint(LookupTable(requested, ids.row_count, 2 * ids.size)), "key"
        )
        return matched_docs.select("id", "text").distinct()

    components = find_similar_components(distinct_sketches, fetch_texts, rule.likeness)
    labelled = distinct_sketches.frame.join(with_join_hint(components), "id", "left")
    representatives = materialize_table(
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("lead"))
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    with_representative = representatives.join_to(
        labelled, ["component"], salt("id"), "left"
    )
    digest_lookup = materialize_table(
        with_representative.select("digest", F.coalesce("lead", "first").alias("lead"))
    )
    release(distinct_sketches.frame, components.frame, representatives.frame)

    representative = F.coalesce("lead", F.struct("key", "doc_id"))
    distinct_docs = sketches.drop("bands").distinct()
    return digest_lookup.join_to(distinct_docs, ["digest"], salt("key"), "left").select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["key"] == F.col("key")).alias("kept"),
    )


def _compute_sketches(rule: NearDedupConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = rule.likeness.sets(texts)
    digests = pa.array(
        [xxhash.xxh3_128_digest(row) for row in shingle_sets], pa.binary()
    )
    bands = band_keys(
        superminhash(shingle_sets, rule.bands * rule.slots_per_band), rule.bands
    )
    columns = [pa.array(shingle_sets.sizes.astype(np.int64)), digests, bands]
    return pa.StructArray.from_arrays(columns, ["size", "digest", "bands"])
