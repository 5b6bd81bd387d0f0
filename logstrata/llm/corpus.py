"""Corpus table readers and the row conventions shared by all operators.

A document is a row with a ``doc_id`` and a ``text``. Null text is treated as empty. Operators pass
other columns through, overwriting any that have the same name as an output column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.sources.tables import table_path

_NULL_ID_SORT_KEY = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` (0 or 1) for the labelled subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies a document by id and text, and sorts by id.

    Null ids sort last. Safe to use as a join key even when ids are null or duplicated.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY))
    # Cast to the exact type read back from Parquet so that joins can reuse the partitioning.
    return F.struct(rank, F.xxhash64("doc_id", "text")).cast(
        "struct<rank: long, content: long>"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    columns = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(columns).drop(temp_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs
