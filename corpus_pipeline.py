"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUT

``TABLES`` holds ``documents.parquet`` and ``labels.parquet``. Each stage is written under ``OUT``
and read back as the next one's input, so an interrupted run resumes after its last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from logstrata.llm.corpus import read_documents, read_labels
from logstrata.llm.line_dedup import drop_duplicate_lines
from logstrata.llm.near_dedup import drop_near_duplicates
from logstrata.llm.packing import VOCABULARY_FILE, pack_documents, with_checksums
from logstrata.llm.pii import redact_pii
from logstrata.llm.quality_vote import drop_low_quality
from logstrata.llm.tokens import vocabulary_path
from logstrata.session import build_session
from logstrata.sources.files import Location
from logstrata.sources.scratch import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a vote of their nearest labelled neighbours."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, and drop documents left empty."""
    return drop_duplicate_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII by replacing addresses, numbers, secrets and names with placeholder tags."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 4096 tokens."""
    return with_checksums(pack_documents(docs, vocabulary_path(VOCABULARY_FILE)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    A stage is complete once its marker file records its output directory. Stages already completed
    in ``out_dir`` are skipped. Raises ``ValueError`` if they were built from another ``sf_dir``.
    """
    output_root = Location(spark, out_dir or scratch_folder(spark))
    docs = read_documents(spark, sf_dir)
    source_path = Location(spark, sf_dir).absolute
    for name, stage in STAGES:
        marker = output_root / f"{name}.json"
        if not marker.exists():
            result_df = stage(spark, docs, sf_dir)
            stage_dir = output_root.new_folder(name)
            result_df.write.parquet(str(stage_dir), mode="append")
            marker.create_json({"folder": stage_dir.name, "source": source_path})
        metadata = marker.read_json()
        if metadata["source"] != source_path:
            raise ValueError(
                f"{output_root} holds the stages of {metadata['source']}, not of {source_path}"
            )
        docs = spark.read.parquet(str(output_root / metadata["folder"]))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.tables, arguments.out).count()} pieces packed"
    )
