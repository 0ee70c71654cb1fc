"""Collect, merge and remove half-open document spans."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten

from bondrecon.llm.support.arrays import merge_spans, lengths_to_offsets, runs
from bondrecon.llm.support.frames import Columns, named
from bondrecon.llm.support.words import to_binary_array

SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"
DOCUMENT_SPANS_SCHEMA = f"doc_id long, version int, spans {SPAN_LIST_TYPE}"

# Spark strings are shorter than 2 GiB, so a group ID fits in the bits above any offset.
_OFFSET_BITS = 32


def document_key() -> dict[str, Column]:
    """Return the key columns: ``doc_id``, plus a text hash ``version`` for rows sharing an ID."""
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``, dropping rows with a null ID or text."""
    return docs.select(*named(document_key()), "text").dropna()


def build_span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build one ``SPAN_LIST_TYPE`` value per pair of consecutive ``offsets``."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def merge_spans_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans within each group and return them sorted by group ID and start."""
    base = group_ids.astype(np.int64) << _OFFSET_BITS
    mask = (1 << _OFFSET_BITS) - 1
    starts, ends = merge_spans(base + starts, base + ends)
    return starts >> _OFFSET_BITS, starts & mask, ends & mask


def build_document_spans(
    doc_id: np.ndarray, version: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Columns:
    """Build ``DOCUMENT_SPANS_SCHEMA`` rows containing each document's merged spans."""
    order = np.lexsort((version, doc_id))
    run_starts, counts = runs(doc_id[order], version[order])
    group_ids = np.repeat(np.arange(len(run_starts)), counts)
    group_ids, start, end = merge_spans_by_group(group_ids, start[order], end[order])
    spans = build_span_lists(lengths_to_offsets(runs(group_ids)[1]), start, end)
    return {
        "doc_id": doc_id[order[run_starts]],
        "version": version[order[run_starts]],
        "spans": spans,
    }


def collect_spans_by_document(spans: DataFrame, output_column: str) -> DataFrame:
    """Aggregate ``DOCUMENT_SPANS_SCHEMA`` rows into one row per document."""
    return spans.groupBy("doc_id", "version").agg(
        flatten(collect_list("spans")).alias(output_column)
    )


def merge_span_lists(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each list's spans and return row indices, starts and ends. Nulls count as empty."""
    spans = span_lists.flatten()
    counts = pc.fill_null(pc.list_value_length(span_lists), 0).to_numpy()
    bounds = (spans.field(name).to_numpy() for name in ("start", "end"))
    return merge_spans_by_group(np.repeat(np.arange(len(span_lists)), counts), *bounds)


def remove_spans(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint spans from the texts in ``data``. Each must lie within one text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, text_offsets)
    ]
    return to_binary_array(data[keep_mask], text_offsets - removed_before)
