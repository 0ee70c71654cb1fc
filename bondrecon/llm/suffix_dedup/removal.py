"""Remove later occurrences of long duplicate byte substrings from a corpus (Lee et al., 2022)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bondrecon.llm.suffix_dedup.blocks import (
    MAX_LENGTH,
    OFFSET_BITS,
    build_candidate_blocks,
)
from bondrecon.llm.suffix_dedup.doubling import map_blocks, rank_suffixes, unpack_ranks
from bondrecon.llm.support import arrays, spans
from bondrecon.llm.support.frames import (
    Columns,
    join_results,
    stage,
    apply_text_udf,
    with_struct_fields,
)
from bondrecon.llm.support.words import concat_text_bytes

MIN_REPEAT_BYTES = 100


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Earlier means under a smaller ``doc_id``, or at a lower offset in the same text. Occurrences
    may overlap, never cross documents, and are always matched against the original input. Every
    row is returned with these columns, replacing any existing columns of the same names:

    * ``n_bytes`` and ``n_removed``
    * ``removed_spans``: the maximal removed spans, as half-open byte ranges
    * ``kept_bytes``: the remaining bytes, as binary because removal can split a character

    Null text is treated as empty, and there is no limit on text length. Duplicate rows count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Rows with a null id are excluded from matching.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_LENGTH} bytes")
    ranked = rank_suffixes(
        build_candidate_blocks(spans.select_keyed_texts(docs), length), length
    )
    duplicate_spans = map_blocks(
        ranked,
        partial(_find_duplicate_spans, length=length),
        spans.DOCUMENT_SPANS_SCHEMA,
    )
    removed_spans = stage(
        spans.collect_spans_by_document(duplicate_spans, "removed_spans")
    )

    ddl = f"n_bytes long, n_removed long, removed_spans {spans.SPAN_LIST_TYPE}, kept_bytes binary"
    result_struct = apply_text_udf(
        _remove_duplicate_spans, ddl, text=col("text"), spans=col("removed_spans")
    )
    return with_struct_fields(
        join_results(docs, removed_spans, **spans.document_key()), result_struct
    )


def _find_duplicate_spans(block: pa.RecordBatch, length: int) -> Columns:
    """Return document-relative spans for suffixes whose rank is less than their position."""
    duplicate_offsets, ranks = unpack_ranks(block)
    removal_offsets = duplicate_offsets[
        ranks[duplicate_offsets]
        < (block["block"][0].as_py() << OFFSET_BITS) + duplicate_offsets
    ]
    run_starts, run_lengths = arrays.runs(arrays.subtract_index(removal_offsets))

    regions = block["regions"].flatten()
    doc_id, version, region_start, lengths = (
        field.to_numpy() for field in regions.flatten()
    )
    region_offsets = arrays.lengths_to_offsets(lengths + 1)
    region = np.searchsorted(region_offsets, removal_offsets[run_starts], "right") - 1
    start = region_start[region] + removal_offsets[run_starts] - region_offsets[region]
    return spans.build_document_spans(
        doc_id[region], version[region], start, start + run_lengths + length - 1
    )


def _remove_duplicate_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = concat_text_bytes(batch["text"])
    row, start, end = spans.merge_span_lists(batch["spans"])
    spans_per_row = np.bincount(row, minlength=len(batch))
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": arrays.sums(end - start, spans_per_row),
        "removed_spans": spans.build_span_lists(
            arrays.lengths_to_offsets(spans_per_row), start, end
        ),
        "kept_bytes": spans.remove_spans(
            data, offsets, offsets[row] + start, offsets[row] + end
        ),
    }
