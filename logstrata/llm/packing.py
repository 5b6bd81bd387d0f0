"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece of ``n`` tokens has size class ``capacity // n``, and a sequence of class ``k`` holds exactly
``k`` pieces. Placement needs no search or knowledge of other pieces, so each task packs its
partition in a single streaming pass without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logstrata.llm.arrays import text_slices
from logstrata.llm.corpus import null_to_empty, read_documents
from logstrata.llm.runtime import release_memory, ship_library
from logstrata.llm.tokens import TOKEN_TYPE, vocabulary_path, worker_encoder

VOCABULARY_FILE = "word_bpe_49k.json"
_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("token_ids", pa.binary())]
)
_SLICE_BYTES = 6_000_000
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``capacity`` tokens, and each document ends with ``end_id``.

    A piece may leave up to ``slack`` tokens of its slot in a sequence unused; otherwise it is
    split. With ``slack=capacity``, only documents longer than a sequence are split.
    """

    capacity: int = 4096
    end_id: int = 2
    slack: int = 32

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.slack < 0:
            raise ValueError("capacity must be positive and slack not negative")

    def piece_lengths(self, num_tokens: int) -> Iterator[int]:
        """Yield a document's piece lengths. Each piece that is split off fills its slot exactly."""
        while num_tokens:
            size_class = self.capacity // num_tokens
            fits = size_class and self.capacity // size_class - num_tokens <= self.slack
            length = num_tokens if fits else self.capacity // (size_class + 1)
            yield length
            num_tokens -= length


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents, returning one row per piece with its document and sequence offsets.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``,
    ``size_class`` and ``token_ids`` (little-endian, 32 bits each). ``tokenizer_path`` points to a
    ``tokenizers`` file. Sequence ids are unique but not contiguous, and depend on the input
    partitioning. Sequences never span tasks, so a retried task replaces all of its sequences.

    Null or empty text yields only the end token, and long text spans multiple sequences. Every row
    is packed, including duplicates and rows with null ids. Other columns are ignored. Empty input
    returns no rows.
    """
    ship_library(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = docs.select(F.col("doc_id").cast("long"), null_to_empty().alias("text"))
    return texts.mapInArrow(
        partial(_pack_partition, tokenizer_json, packing),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def build_padded_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Assemble stored pieces into padded sequences.

    Returns ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``. Sequences whose
    length is a power of two can be batched as is and are not padded.
    """
    num_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(packing.capacity - num_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_TYPE).tobytes().hex()), pad_length)
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn("piece_offsets", F.col("pieces.offset"))
        .withColumn("token_ids", F.concat(concatenated_ids, padding))
        .drop("pieces")
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can validate the token ids they load."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(*_INT_COLUMNS[:3], checksum, *_INT_COLUMNS[3:], "token_ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the placement of each piece."""
    pieces = pack_documents(
        read_documents(spark, data_dir), vocabulary_path(VOCABULARY_FILE)
    )
    return with_checksums(pieces).drop("token_ids")


def _pack_partition(
    definition: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sequences = _pack_by_size_class(
        _tokenize_and_split(batches, definition.value, packing), packing.capacity
    )
    indexed_sequences = enumerate(sequences, TaskContext.get().partitionId() << 32)
    while sequence_batch := list(islice(indexed_sequences, _SEQUENCES_PER_BATCH)):
        rows = []
        for sequence_id, pieces in sequence_batch:
            offset = 0
            for piece in pieces:
                size_class = packing.capacity // piece.length
                rows.append(
                    (*piece[:4], sequence_id, offset, size_class, piece.token_ids)
                )
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: str, packing: PackingConfig
) -> Iterator[_Piece]:
    end_token = np.array([packing.end_id], TOKEN_TYPE)
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            encoded = worker_encoder(definition).encode(batch["text"][row_slice])
            for doc_id, text_token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                token_ids = np.concatenate([text_token_ids, end_token])
                start = 0
                for length in packing.piece_lengths(len(token_ids)):
                    yield _Piece(
                        doc_id,
                        start,
                        length,
                        len(token_ids),
                        token_ids[start:][:length].tobytes(),
                    )
                    start += length
            release_memory()


def _pack_by_size_class(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    """Pack pieces into one open sequence per size class, then repack any leftovers by first fit."""
    open_by_class: dict[int, list[_Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_by_class[size_class].append(piece)
        if len(open_by_class[size_class]) == size_class:
            yield open_by_class.pop(size_class)
    remaining = [
        piece
        for size_class in sorted(open_by_class)
        for piece in open_by_class[size_class]
    ]
    while remaining:
        sequence = []
        overflow = []
        free_capacity = capacity
        for piece in remaining:
            if piece.length <= free_capacity:
                sequence.append(piece)
                free_capacity -= piece.length
            else:
                overflow.append(piece)
        yield sequence
        remaining = overflow
