"""Word tokenization for column expressions and Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size, translate

from bondrecon.llm.support.arrays import sliding_uint64_view, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Byte translation tables. Any byte mapped to a space acts as a word delimiter.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in LOWERCASE_TABLE
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, as tokenized by ``split_words``."""
    return size(split_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def concat_text_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``suffix``, into bytes and offsets. Nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    if suffix:
        texts = pc.binary_join_element_wise(texts, suffix, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return the given byte ranges of ``data``. Ranges may overlap."""
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def slice_to_binary_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the result of ``slice_bytes`` as an Arrow binary array."""
    return pa.array(slice_bytes(data, starts, ends), pa.binary())


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, stored in one byte array with a space after each word."""

    data: np.ndarray
    offsets: np.ndarray  # byte offset of each word in data
    text_offsets: np.ndarray  # index of each text's first word
    source_ends: np.ndarray  # end byte offset of each word in its original text

    @staticmethod
    def split(texts: pa.Array, translation: bytes = WHITESPACE_TABLE) -> TokenizedBatch:
        """Apply the ``translation`` table and tokenize ``texts``. Null texts yield no words."""
        source, text_starts = concat_text_bytes(texts, b" ")
        source = np.frombuffer(source.tobytes().translate(translation), np.uint8)
        keep_mask = source != SPACE
        ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[ends] = True
        data = source[keep_mask]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        text_offsets = np.searchsorted(ends, text_starts)
        ends -= np.repeat(text_starts[:-1], np.diff(text_offsets))
        return TokenizedBatch(data, offsets, text_offsets, ends)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.text_offsets)

    def text_index(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.text_offsets) - 1), self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within one text."""
        text_ids = self.text_index()
        end_text_ids = text_ids[width - 1 :]
        return np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)

    def source_starts(self, indices: np.ndarray) -> np.ndarray:
        """Return the start byte offsets of the words at ``indices`` in their original texts."""
        return self.source_ends[indices] - (
            self.offsets[indices + 1] - self.offsets[indices] - 1
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each word, including its trailing space."""
        return to_binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        blocks = sliding_uint64_view(self.data)
        positions = self.offsets[:-1]
        remaining = np.diff(self.offsets)
        hashes = mix64(blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        indices = np.arange(len(self))
        while len(active := np.flatnonzero(remaining > 8)):
            indices = indices[active]
            positions = positions[active] + 8
            remaining = remaining[active] - 8
            hashes[indices] = mix64(
                hashes[indices]
                + (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            )
        return hashes
