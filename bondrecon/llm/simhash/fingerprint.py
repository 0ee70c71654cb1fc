"""SimHash fingerprints (Charikar, 2002) over word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from bondrecon.llm.support.arrays import concat_ranges
from bondrecon.llm.support.frames import Columns, apply_text_udf
from bondrecon.llm.support.words import LOWERCASE_TABLE, TokenizedBatch, slice_bytes

SHINGLE_WORDS = 3
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces, and every occurrence is counted.
    Text with fewer than ``shingle_words`` words forms a single shingle. Text that is null or has
    no words gets fingerprint zero.
    """
    batch_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_text_udf(batch_fn, "fingerprint long", text=text)["fingerprint"]


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    words = TokenizedBatch.split(batch["text"], LOWERCASE_TABLE)
    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    start_indices = concat_ranges(words.text_offsets[:-1], shingle_counts)
    end_offsets = words.offsets[start_indices + np.repeat(widths, shingle_counts)] - 1
    shingles = slice_bytes(words.data, words.offsets[start_indices], end_offsets)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    # Deriving bit counts from per-text byte histograms is much cheaper than unpacking every hash.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    histogram_offsets = np.repeat(np.arange(len(batch)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(batch)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {"fingerprint": np.packbits(majority_bits, axis=1).view("<i8").ravel()}
