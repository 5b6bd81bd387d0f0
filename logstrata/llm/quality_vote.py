"""Document quality scoring by weighted k-nearest-neighbour voting in a latent semantic space."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.arrays import Ragged, hash_strings, splitmix64, split_words
from logstrata.llm.corpus import null_to_empty, read_documents, read_labels
from logstrata.llm.runtime import sliced_arrow_udf, materialize_table
from logstrata.sources.scratch import release

MIN_QUALITY_SCORE = 0.7
MAX_EXAMPLES = 8192
# Weight votes by cosine similarity to this power, so a few close examples outweigh many far ones.
SIMILARITY_EXPONENT = 8
_WORD_TERMS = 512
_SHAPE_TERMS = 253
_REPETITION_TERMS = 3
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPETITION_TERMS
# Word shapes separate junk from prose in any language, so they get more weight than the words.
_WORD_WEIGHT = 0.5
_SLICE_BYTES = 1_500_000
_ROWS_PER_BLOCK = 128
_QUANTIZATION_SCALE = 4000

# Word shape: collapse each run of capitals, other letters or digits to one character; keep symbols.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class KnnQualityModel:
    """A k-NN model of labelled documents, stored as quantized unit vectors in ``basis`` space."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a quantized unit vector in the latent space."""
        return _quantize(_l2_normalize(term_vectors(texts) @ self.basis))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours.

        Cosine similarity to all examples is computed one block of texts at a time, and ties for
        the k-th neighbour are all included. A text with no similar examples, such as one without
        words, scores 0. A model with no examples has no basis for rejection, so all texts score 1.
        """
        if not len(self.labels):
            return np.ones(len(texts))
        embeddings = self.place(texts)
        kth_index = max(len(self.labels) - self.neighbours, 0)
        scores = np.zeros(len(texts))
        for start in range(0, len(embeddings), _ROWS_PER_BLOCK):
            similarities = embeddings[start : start + _ROWS_PER_BLOCK] @ self.examples.T
            cutoff = np.maximum(
                np.partition(similarities, kth_index, axis=1)[:, [kth_index]], 1
            )
            rows, neighbour_ids = np.divmod(
                np.flatnonzero(similarities >= cutoff), len(self.labels)
            )
            weights = (
                similarities[rows, neighbour_ids].astype(np.float64)
                / _QUANTIZATION_SCALE**2
            ) ** SIMILARITY_EXPONENT
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_ids], len(similarities)
            )
            scores[start : start + _ROWS_PER_BLOCK] = positive_weight / np.where(
                total_weight > 0, total_weight, 1
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    dimensions: int = 32,
    neighbours: int = 10,
) -> KnnQualityModel:
    """Fit a truncated SVD on the labelled documents and embed them in the resulting space.

    At most ``most_examples`` labelled documents are sampled by id hash, which bounds the data
    collected to the driver (3 KB per document) and broadcast. Labels with a null id or ``quality``,
    or no matching document, are ignored. Duplicate labels are averaged. If an id has several
    texts, the lexicographically largest is used.
    """
    sampled_labels = materialize_table(
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    ).frame
    vectorize_udf = sliced_arrow_udf(_arrow_term_vectors, "array<float>", _SLICE_BYTES)
    sample = (
        docs.select("doc_id", null_to_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", vectorize_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    release(sampled_labels)
    vectors = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    eigenvalues, eigenvectors = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
    basis = eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
    examples = _quantize(_l2_normalize(vectors @ basis))
    return KnnQualityModel(basis, examples, sample["label"].to_numpy(), neighbours)


def quality_score(spark: SparkSession, vote: KnnQualityModel) -> Column:
    """Return a column that scores each row from 0 to 1, based only on its full ``text``.

    Rows are scored independently, including duplicates and rows with null ids. Empty input stays
    empty. Null text is treated as an empty string.
    """
    broadcast_model = spark.sparkContext.broadcast(vote)
    return sliced_arrow_udf(
        partial(_score_batch, broadcast_model), "double", _SLICE_BYTES
    )(null_to_empty())


def is_held_out() -> Column:
    """Flag the 25% of ids whose labels are held out to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Fit on the non-holdout labels and return rows scoring at least ``min_score``, unchanged."""
    model = fit_quality_model(docs, labels.where(~is_held_out()))
    return docs.where(quality_score(docs.sparkSession, model) >= min_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document from the labels of its nearest neighbours."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_labels(spark, data_dir).where(~is_held_out()))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed term frequencies, normalized by text length.

    Every word yields three terms: the word itself, its shape, and a code for whether it repeats
    the previous word or ends a trigram that occurs more than once in the text.
    """
    vocabulary, words = split_words(texts)
    shapes = vocabulary.dictionary_encode()
    shape_ids = shapes.indices.to_numpy()
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(
            shapes.dictionary, pattern, replacement
        ).dictionary_encode()
        shape_ids = shapes.indices.to_numpy()[shape_ids]
    row_indices = words.owners
    word_hashes = hash_strings(vocabulary)[words.values]
    shape_hashes = hash_strings(shapes.dictionary)[shape_ids][words.values]
    repetition = _repetition_codes(
        word_hashes + splitmix64(np.arange(len(texts)))[row_indices]
    )

    def compute_sqrt_tf(terms: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_indices = row_indices * n_buckets + (terms % np.uint64(n_buckets)).view(
            np.int64
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )
        return np.sqrt(counts / np.maximum(words.sizes, 1)[:, None]).astype(np.float32)

    structural_features = [
        compute_sqrt_tf(shape_hashes, _SHAPE_TERMS),
        compute_sqrt_tf(repetition, _REPETITION_TERMS),
    ]
    return np.hstack(
        [_WORD_WEIGHT * compute_sqrt_tf(word_hashes, _WORD_TERMS), *structural_features]
    )


def _repetition_codes(word_hashes: np.ndarray) -> np.ndarray:
    """Encode each word: 2 if it equals the previous one, 1 if it ends a repeated trigram, or 0."""
    codes = np.zeros(len(word_hashes), np.uint64)
    trigrams = (
        splitmix64(splitmix64(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    order = np.argsort(trigrams)
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    codes[order[duplicates] + 2] = codes[order[duplicates + 1] + 2] = 1
    codes[1:][word_hashes[1:] == word_hashes[:-1]] = 2
    return codes


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize to integers whose float32 products are exact, so scores don't depend on batching."""
    return np.rint(unit_vectors * _QUANTIZATION_SCALE).astype(np.float32)


def _arrow_term_vectors(texts: pa.Array) -> pa.Array:
    return Ragged(
        term_vectors(texts).ravel(), np.arange(len(texts) + 1) * _NUM_TERMS
    ).to_arrow()


def _score_batch(vote: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(vote.value.scores(texts))
