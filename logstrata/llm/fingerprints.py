"""Text fingerprints based on Lempel-Ziv phrase sets (Raff and Nicholas, 2017).

Texts that compress well together parse into mostly the same phrases, so the overlap of their
phrase sets is a proxy for compression distance. MinHash makes that overlap cheap to estimate.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import Ragged, splitmix64
from logstrata.llm.corpus import null_to_empty
from logstrata.llm.expressions import let, total
from logstrata.llm.runtime import sliced_arrow_udf
from logstrata.llm.signatures import minhash

SIGNATURE_LENGTH = 128
_SIGNATURE_DTYPE = np.dtype("<u2")
_SLICE_BYTES = 300_000


def phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by scanning left to right for the shortest unseen phrases."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def with_fingerprint(
    docs: DataFrame, input_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a 256-byte fingerprint that depends only on the text in ``input_col``.

    Null text is treated as empty, and long text is not truncated. Rows are processed independently,
    regardless of ids or duplicates. Empty input returns no rows.
    """
    return docs.withColumn(
        output_col,
        sliced_arrow_udf(_compute_fingerprints, "binary", _SLICE_BYTES)(
            null_to_empty(input_col)
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null.

    This estimates the Jaccard similarity of the phrase sets with a standard error of at most 0.045.
    """
    width = _SIGNATURE_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.lit(SIGNATURE_LENGTH * width), F.lit(width))

    def split_into_slots(fingerprint: Column) -> Column:
        return F.transform(starts, lambda start: F.substring(fingerprint, start, width))

    matches = F.zip_with(
        let(left, split_into_slots),
        let(right, split_into_slots),
        lambda a, b: (a == b).cast("int"),
    )
    return total(matches) / SIGNATURE_LENGTH


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    phrase_hashes = [
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, phrase_set)),
            np.uint64,
            len(phrase_set),
        )
        for phrase_set in map(phrases, texts.to_pylist())
    ]
    hash_sets = Ragged.of_sizes(
        np.concatenate(phrase_hashes),
        np.array([len(hashes) for hashes in phrase_hashes]),
    )
    signatures = splitmix64(minhash(hash_sets, SIGNATURE_LENGTH)).astype(
        _SIGNATURE_DTYPE
    )
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())
