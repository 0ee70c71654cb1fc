"""Word-level substring deduplication across documents, using super-k-mer partitioning.

1. Each batch of documents resolves its local duplicate windows first, so even a passage shared by
   a third of the corpus is shuffled only once per batch.
2. The remaining windows are packed into super-k-mers and shuffled to buckets by minimiser.
3. Each bucket sorts its windows, compares them exactly, and emits those that also occur under a
   smaller ``doc_id``.
4. The duplicate spans are merged per document and removed from its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from bondrecon.llm.support import arrays, spans
from bondrecon.llm.support.frames import (
    Columns,
    join_results,
    map_texts,
    stage,
    apply_text_udf,
    with_struct_fields,
)
from bondrecon.llm.support.packets import (
    Chunk,
    PacketLayout,
    Records,
    BucketShuffle,
    split_resolved_packets,
)
from bondrecon.llm.support.superkmers import WindowPartitioner, build_partitioner
from bondrecon.llm.support.words import (
    SPACE,
    TokenizedBatch,
    to_binary_array,
    slice_to_binary_array,
    concat_text_bytes,
)

WINDOW_WORDS = 13

_MINIMISER_WORDS = 3

# A run of consecutive windows: document key, starting word index and window count.
_RUN_PACKETS = PacketLayout(
    doc_id=np.int64, version=np.int32, start=np.int32, windows=np.int32
)
_SUPERKMER_PACKETS = PacketLayout(work="windows", **_RUN_PACKETS.fields, words=bytes)

# Window buckets per duplicate-run bucket; there are far fewer duplicate runs than windows.
_FAN_IN = 8


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Every row is returned with these columns, replacing any existing columns of the same names:

    * ``n_words`` and ``n_removed``
    * ``removed_spans``: the maximal removed spans, as half-open word index ranges
    * ``kept_text``: the text without the removed words and their trailing whitespace

    Text with no duplicates is unchanged. Null text has zero words and stays null. Duplicates
    within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. There is no limit on text length.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = spans.select_keyed_texts(docs)
    minimiser_fn = partial(_batch_minimisers, window=window)
    routing = build_partitioner(texts.select("text"), minimiser_fn, _SUPERKMER_PACKETS)
    home = BucketShuffle(_RUN_PACKETS, routing.shuffle.buckets // _FAN_IN + 1)
    pack_fn = partial(_pack_superkmers, window=window, routing=routing, home=home)
    packets = map_texts(texts, pack_fn, _SUPERKMER_PACKETS.ddl)
    duplicates = routing.shuffle.reduce(
        packets, partial(_find_repeats, window=window, home=home), _RUN_PACKETS.ddl
    )
    merged_spans = home.reduce(
        duplicates, partial(_merge_spans, window=window), spans.DOCUMENT_SPANS_SCHEMA
    )

    removed_spans = stage(
        spans.collect_spans_by_document(merged_spans, "removed_spans")
    )
    docs_with_spans = join_results(docs, removed_spans, **spans.document_key())
    ddl = f"n_words long, n_removed long, removed_spans {spans.SPAN_LIST_TYPE}, kept_text binary"
    result_struct = apply_text_udf(
        _remove_spans, ddl, text=col("text"), spans=col("removed_spans")
    )
    kept_text = when(col("text").isNotNull(), col("kept_text").cast("string"))
    return with_struct_fields(docs_with_spans, result_struct).withColumn(
        "kept_text", kept_text
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over word sequences, with a duplicate flag for each window."""

    strings: Records  # one record per word sequence (a run of windows)
    string: np.ndarray  # each window's index into strings
    first_word: (
        np.ndarray
    )  # each window's first word index in the concatenated sequences
    start: np.ndarray  # each window's first word index in its document
    repeated: np.ndarray  # whether the window also occurs under a smaller doc_id

    @staticmethod
    def compare(
        strings: Records, word_offsets: np.ndarray, words: pa.Array, width: int
    ) -> _Windows:
        """Flag duplicate windows in ``strings``, whose ``words`` start at ``word_offsets``."""
        counts = strings["windows"]
        string_index = np.repeat(np.arange(len(counts)), counts)
        first_word = arrays.concat_ranges(word_offsets[:-1], counts)
        word_ids = words.dictionary_encode().indices.to_numpy()

        def windows_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            window_view = np.lib.stride_tricks.sliding_window_view(word_ids, width)
            return (
                window_view[first_word[left]] != window_view[first_word[right]]
            ).any(axis=1)

        hashes = arrays.hash_windows(word_ids.astype(np.uint64), width)[first_word]
        group = arrays.find_first_occurrences(hashes, windows_differ)
        doc_id = strings["doc_id"][string_index]
        min_doc_id = doc_id.copy()
        np.minimum.at(min_doc_id, group, doc_id)
        start = arrays.concat_ranges(strings["start"], counts)
        return _Windows(
            strings, string_index, first_word, start, min_doc_id[group] < doc_id
        )

    def runs(self, mask: np.ndarray) -> tuple[Records, np.ndarray]:
        """Return the windows selected by ``mask`` as runs, plus each run's first word index."""
        indices = np.flatnonzero(mask)
        run_starts, counts = arrays.runs(
            self.string[indices], arrays.subtract_index(indices)
        )
        return (
            self.runs_from(indices[run_starts], counts),
            self.first_word[indices[run_starts]],
        )

    def runs_from(self, run_starts: np.ndarray, counts: np.ndarray) -> Records:
        """Build run records from starting window indices and window counts."""
        doc_keys = {
            key: self.strings[key][self.string[run_starts]]
            for key in ("doc_id", "version")
        }
        return {**doc_keys, "start": self.start[run_starts], "windows": counts}


def _document_buckets(runs: Records, home: BucketShuffle) -> np.ndarray:
    return home.bucket_of(runs["doc_id"] + runs["version"])


def _minimisers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    width = min(_MINIMISER_WORDS, window)
    return arrays.rolling_min(
        arrays.hash_windows(word_hashes, width), window - width + 1
    )


def _batch_minimisers(batch: pa.RecordBatch, window: int) -> np.ndarray:
    words = TokenizedBatch.split(batch["text"])
    return _minimisers(words.hashes(), window)[words.window_starts(window)]


def _pack_superkmers(
    batch: pa.RecordBatch, window: int, routing: WindowPartitioner, home: BucketShuffle
) -> Columns:
    """Pack super-k-mers for the shuffle. Locally resolved duplicates are packed without words."""
    words = TokenizedBatch.split(batch["text"])
    documents = {
        "doc_id": batch["doc_id"].to_numpy(),
        "version": batch["version"].to_numpy(),
        "start": np.zeros(len(batch), np.int32),
        "windows": np.maximum(words.counts() - window + 1, 0),
    }
    windows = _Windows.compare(documents, words.text_offsets, words.spellings(), window)
    duplicates, first_word = windows.runs(windows.repeated)
    duplicates["words"] = slice_to_binary_array(words.data, first_word, first_word)
    resolved_packets = routing.shuffle.pack(
        ~_document_buckets(duplicates, home), duplicates
    )

    hashes = words.hashes()
    unresolved_starts = windows.first_word[~windows.repeated]
    buckets, first_word, counts = routing.superkmers(
        unresolved_starts,
        _minimisers(hashes, window)[unresolved_starts],
        arrays.hash_windows(hashes, window)[unresolved_starts],
        windows.string[~windows.repeated],
    )
    superkmers = windows.runs_from(
        np.searchsorted(windows.first_word, first_word), counts
    )
    bounds = words.offsets[first_word], words.offsets[first_word + counts + window - 1]
    superkmer_packets = routing.shuffle.pack(
        buckets, superkmers | {"words": slice_to_binary_array(words.data, *bounds)}
    )
    return pa.concat_batches(
        [pa.record_batch(resolved_packets), pa.record_batch(superkmer_packets)]
    )


def _find_repeats(
    chunks: Iterator[Chunk], window: int, home: BucketShuffle
) -> Iterator[Columns]:
    """Yield each bucket's duplicate runs. Only unflagged windows carry over to its next chunk."""
    carryover = []
    for chunk, bucket_continues in chunks:
        resolved_packets, packets = split_resolved_packets(chunk)
        yield resolved_packets

        superkmers = _SUPERKMER_PACKETS.unpack(packets, *carryover)
        data = concat_text_bytes(superkmers["words"])[0]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        word_offsets = arrays.lengths_to_offsets(superkmers["windows"] + window - 1)
        windows = _Windows.compare(
            superkmers, word_offsets, to_binary_array(data, offsets), window
        )
        duplicates, _ = windows.runs(windows.repeated)
        yield home.pack(_document_buckets(duplicates, home), duplicates)

        carryover = []
        if bucket_continues:
            retained_runs, first_word = windows.runs(~windows.repeated)
            bounds = (
                offsets[first_word],
                offsets[first_word + retained_runs["windows"] + window - 1],
            )
            carryover = [
                retained_runs | {"words": slice_to_binary_array(data, *bounds)}
            ]


def _merge_spans(chunks: Iterator[Chunk], window: int) -> Iterator[Columns]:
    for packets, _ in chunks:
        runs = _RUN_PACKETS.unpack(packets)
        ends = runs["start"] + runs["windows"] + window - 1
        yield spans.build_document_spans(
            runs["doc_id"], runs["version"], runs["start"], ends
        )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch.split(batch["text"])
    data, text_offsets = concat_text_bytes(batch["text"])
    row, start, end = spans.merge_span_lists(batch["spans"])

    def to_byte_offset(word_index: np.ndarray) -> np.ndarray:
        """Map word indices to offsets in ``data``; one past the last word maps to the text end."""
        batch_word_index = np.minimum(
            words.text_offsets[row] + word_index, len(words) - 1
        )
        word_start = text_offsets[row] + words.source_starts(batch_word_index)
        return np.where(
            word_index < words.counts()[row], word_start, text_offsets[row + 1]
        )

    spans_per_row = np.bincount(row, minlength=len(batch))
    return {
        "n_words": words.counts(),
        "n_removed": arrays.sums(end - start, spans_per_row),
        "removed_spans": spans.build_span_lists(
            arrays.lengths_to_offsets(spans_per_row), start, end
        ),
        "kept_text": spans.remove_spans(
            data, text_offsets, to_byte_offset(start), to_byte_offset(end)
        ),
    }
