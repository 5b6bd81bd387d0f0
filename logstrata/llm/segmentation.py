"""Sampled SentencePiece segmentations for subword regularisation (Kudo, 2018), and decoding."""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.arrays import Ragged, bounded_slices, code_points, offsets_from_sizes
from logstrata.llm.corpus import read_documents, with_struct_fields
from logstrata.llm.piece_lattice import NO_PIECE, Lattice, Vocabulary
from logstrata.llm.runtime import sliced_arrow_udf, ship_library
from logstrata.llm.tokens import vocabulary_path

MODEL = "piece_bpe_32k.model"
CHARACTERS_PER_LATTICE = 2_000_000
_SLICE_BYTES = 1_500_000
_IDS_AT_ONCE = 200_000


def sample_pieces(
    docs: DataFrame,
    model: str,
    key: str = "doc_id",
    seed: int = 0,
    alpha: float = 0.5,
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation of ``text`` sampled with the model file at ``model``.

    Each segmentation is weighted by its probability raised to the power ``alpha``: 0 samples
    uniformly, and a large value selects the most probable one. Sampling is deterministic given the
    text, the ``key`` column and the ``seed``; use a different seed for each epoch. With ``verify``,
    the ids are also decoded, and ``lossless`` indicates whether the result matches the text.

    Text is not normalised, and out-of-vocabulary characters fall back to their UTF-8 bytes, so
    :func:`decoded` restores any text of any length exactly. Null text produces null and empty text
    an empty array. Null keys are treated like any other key, and duplicate rows get the same ids.
    Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())
    schema = (
        "piece_ids array<int>, lossless boolean" if verify else "piece_ids array<int>"
    )
    sample_udf = sliced_arrow_udf(
        partial(_sample, broadcast_model, alpha, verify), schema, _SLICE_BYTES
    )
    return with_struct_fields(
        docs, sample_udf(F.col("text").cast("string"), F.xxhash64(F.lit(seed), key))
    )


def decoded(spark: SparkSession, piece_ids: Column, model: str) -> Column:
    """Decode piece ids to text, skipping control ids and replacing invalid UTF-8 with U+FFFD."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(Path(model).read_bytes())
    decode_udf = F.arrow_udf(
        lambda ids: decode(_worker_vocabulary(broadcast_model.value), ids), "string"
    )
    return decode_udf(piece_ids)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible segmentation of each document and check that it round-trips."""
    sampled_df = sample_pieces(
        read_documents(spark, data_dir), vocabulary_path(MODEL), verify=True
    )
    piece_count = F.array_size("piece_ids").cast("long").alias("n_pieces")
    return sampled_df.select("doc_id", piece_count, "lossless", "piece_ids")


def encode(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> Ragged:
    """Sample piece ids for each text, prepending a space so the first word encodes like the rest.

    Texts are split into chunks at boundaries that no piece can span. Chunks are independent, so
    the forward pass runs only once per distinct chunk.
    """
    prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
    characters = code_points(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    if not len(characters.values):
        return Ragged(np.zeros(0, np.int32), characters.offsets)
    is_boundary = np.concatenate(
        [[True], ~vocabulary.may_join(characters.values), [True]]
    )
    is_boundary[characters.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks_per_text = np.diff(np.searchsorted(boundaries, characters.offsets))
    chunk_seeds = np.repeat(seeds - characters.offsets[:-1], chunks_per_text)
    pieces = []
    for batch_slice in bounded_slices(np.diff(boundaries), CHARACTERS_PER_LATTICE):
        start = boundaries[batch_slice.start]
        end = boundaries[batch_slice.stop]
        local_offsets = boundaries[batch_slice.start : batch_slice.stop + 1] - start
        distinct_chunks, chunk_indices = _distinct_rows(
            Ragged(characters.values[start:end], local_offsets)
        )
        lattice = Lattice.filter_forward(distinct_chunks, vocabulary, alpha)
        pieces.append(
            lattice.sample_backward(
                chunk_indices, local_offsets[1:], chunk_seeds[batch_slice] + start
            )
        )
    return _spell_out(vocabulary, characters, np.concatenate(pieces))


def decode(vocabulary: Vocabulary, piece_ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text, preserving nulls."""
    texts = []
    for batch_slice in bounded_slices(Ragged.of_lists(piece_ids).sizes, _IDS_AT_ONCE):
        ids = Ragged.of_lists(piece_ids[batch_slice])
        piece_bytes = vocabulary.spellings.take(ids.values)
        for text_bytes in Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]):
            texts.append(
                text_bytes.tobytes().decode(errors="replace").removeprefix(" ")
            )
    return pa.array(
        texts, pa.string(), mask=piece_ids.is_null().to_numpy(zero_copy_only=False)
    )


@lru_cache(maxsize=1)
def _worker_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _sample(
    model: Broadcast, alpha: float, verify: bool, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    vocabulary = _worker_vocabulary(model.value)
    ids = encode(vocabulary, texts.fill_null(""), seeds.to_numpy(), alpha)
    piece_ids = pa.ListArray.from_arrays(
        ids.offsets.astype(np.int32), ids.values, mask=texts.is_null()
    )
    fields = {"piece_ids": piece_ids}
    if verify:
        fields["lossless"] = pc.equal(decode(vocabulary, piece_ids), texts).fill_null(
            True
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _distinct_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the deduplicated rows and each input row's index into them."""
    item_size = rows.values.itemsize
    buffers = [None, pa.py_buffer(rows.offsets * item_size), pa.py_buffer(rows.values)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(rows), buffers
    ).dictionary_encode()
    sizes = pc.binary_length(encoded.dictionary).to_numpy() // item_size
    values = np.frombuffer(
        encoded.dictionary.buffers()[2], rows.values.dtype, sizes.sum()
    )
    return Ragged.of_sizes(values, sizes), encoded.indices.to_numpy()


def _spell_out(
    vocabulary: Vocabulary, characters: Ragged, pieces_by_end: np.ndarray
) -> Ragged:
    """Collect each text's piece ids, applying UTF-8 byte fallback to unknown characters."""
    end_positions = np.flatnonzero(pieces_by_end != NO_PIECE)
    pieces = pieces_by_end[end_positions]
    unknown_indices = np.flatnonzero(pieces == vocabulary.unknown_id)
    unknown_chars = characters.values[end_positions[unknown_indices]]
    ids_per_piece = np.ones(len(pieces), np.int64)
    ids_per_piece[unknown_indices] += np.searchsorted(
        [0x80, 0x800, 0x10000], unknown_chars, "right"
    )
    ids = np.repeat(pieces, ids_per_piece)
    utf8_bytes = np.frombuffer(
        unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == vocabulary.unknown_id] = vocabulary.byte_ids[utf8_bytes]
    return Ragged(
        ids,
        offsets_from_sizes(ids_per_piece)[
            np.searchsorted(end_positions, characters.offsets)
        ],
    )
