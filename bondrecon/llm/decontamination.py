"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z is lowercased, non-alphanumeric
ASCII separates words, and each word is followed by one space. The automaton contains every word
n-gram of every question and answer, and scans each normalised text once. Matches are mapped back
to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from bondrecon.llm.support import arrays, frames, spans
from bondrecon.llm.support.words import (
    ALPHANUMERIC_TABLE,
    TokenizedBatch,
    concat_text_bytes,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# An automaton uses about 50 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 4 << 20

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_words {spans.SPAN_LIST_TYPE}, hit_chars {spans.SPAN_LIST_TYPE}, "
    "item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a matching benchmark n-gram.

    An n-gram is ``window`` consecutive words from one of an item's ``fields``, such as its question
    or answer; a shorter field counts as a single n-gram. These columns are added or replaced:

    * ``n_words`` and ``n_hit``: the total and matched word counts
    * ``hit_words`` and ``hit_chars``: the merged match spans as half-open word indexes, and as
      character offsets into the original text
    * ``item_ids``: each ``item_id`` with an n-gram in the text, as sorted strings
    * ``contaminated``: whether at least one word and at least ``min_hit_percent`` of words match

    Null texts and fields are treated as empty, and texts may be any length. Rows are evaluated
    independently. Duplicate items are listed once. Items with a null id still produce matches but
    are omitted from ``item_ids``.

    If the benchmark's patterns exceed ``max_pattern_bytes``, they are sharded across several
    automata, with one pass per shard. Sharding does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = explode(array(*fields)).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts)
    *prior_shards, last_shard = _split_by_size(items, max_pattern_bytes // window)

    prior_col = frames.temp_column_name()
    scanned = _with_matches(docs, prior_shards, window, prior_col)
    hits = _scan(
        last_shard, window, col(prior_col)["hit_words"], col(prior_col)["item_ids"]
    )
    meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    annotated = frames.with_struct_fields(scanned, hits).drop(prior_col)
    return annotated.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash ``items`` into shards of at most ``max_bytes``, excluding each shard's longest text."""
    size, num_shards = octet_length("text"), 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        sizes = (
            items.distinct()
            .groupBy(shard_id)
            .agg((F.sum(size) - F.max(size)).alias("bytes"))
        )
        largest_size = sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= max_bytes:
            return [
                items.filter(shard_id == index).distinct()
                for index in range(num_shards)
            ]
        num_shards = max(num_shards + 1, num_shards * largest_size // max(max_bytes, 1))


def _with_matches(
    docs: DataFrame, shards: list[DataFrame], window: int, name: str
) -> DataFrame:
    """Add a struct of ``hit_words`` and ``item_ids`` across ``shards``, null if nothing matches."""
    null_hits = lit(None).cast(
        f"struct<hit_words: {spans.SPAN_LIST_TYPE}, item_ids: array<string>>"
    )
    if not shards:
        return docs.withColumn(name, null_hits)
    key = frames.text_key()
    array_fields = ("hit_words", "item_ids")
    scans = (
        _scan(shard, window, *(null_hits[field] for field in array_fields))
        for shard in shards
    )
    results = [
        frames.stage(docs.select(*frames.named(key), scan.alias("hits")))
        for scan in scans
    ]
    aggs = (
        flatten(collect_set(f"hits.{field}")).alias(field) for field in array_fields
    )
    hits = reduce(DataFrame.union, results).filter("hits.n_hit > 0")
    return frames.join_results(
        docs, hits.groupBy(*key).agg(struct(*aggs).alias(name)), **key
    )


def _scan(items: DataFrame, window: int, hit_words: Column, item_ids: Column) -> Column:
    """Return a ``_HITS_SCHEMA`` struct of matches against ``items``, merged with prior matches."""
    automaton = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.toArrow(), window)
    )
    match_fn = partial(_match_batch, automaton=automaton)
    return frames.apply_text_udf(
        match_fn, _HITS_SCHEMA, text=col("text"), known=hit_words, items=item_ids
    )


def _to_search_string(words: TokenizedBatch) -> str:
    """Decode one character per normalised byte, with a leading space to delimit the first word."""
    return " " + words.data.tobytes().decode("latin-1")


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-delimited n-gram to its word count and item ids."""
    words = TokenizedBatch.split(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    text = _to_search_string(words)
    offsets = words.offsets.tolist()
    ids_by_ngram = defaultdict(set)
    for item_id, first, count in zip(
        items["item_id"].to_pylist(), words.text_offsets, words.counts()
    ):
        ngram_size = max(min(count, window), 1)
        for start in range(first, first + count - ngram_size + 1):
            ids_by_ngram[text[offsets[start] : offsets[start + ngram_size] + 1]].add(
                item_id
            )

    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_ngram.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _match_batch(batch: pa.RecordBatch, automaton: Broadcast) -> frames.Columns:
    words = TokenizedBatch.split(batch["text"], ALPHANUMERIC_TABLE)
    text = _to_search_string(words)
    bounds = words.offsets[words.text_offsets].tolist()
    item_ids = [set(prior_ids or ()) for prior_ids in batch["items"].to_pylist()]
    matches = []
    for row in range(len(batch) if len(automaton.value) else 0):
        for end, (ngram_size, ids) in automaton.value.iter(
            text[bounds[row] : bounds[row + 1] + 1]
        ):
            matches.append((row, bounds[row] + end, ngram_size))
            item_ids[row].update(ids)

    row, end_byte, ngram_size = np.array(matches, np.int64).reshape(-1, 3).T
    end = np.searchsorted(words.offsets, end_byte) - words.text_offsets[row]
    all_spans = zip(
        (row, end - ngram_size, end), spans.merge_span_lists(batch["known"])
    )
    row, start, end = spans.merge_spans_by_group(*map(np.concatenate, all_spans))

    spans_per_row = np.bincount(row, minlength=len(batch))
    first_word = words.text_offsets[row] + start
    last_word = words.text_offsets[row] + end - 1
    byte_spans = np.stack(
        [words.source_starts(first_word), words.source_ends[last_word]]
    )
    char_spans = _character_offsets(batch["text"], row, byte_spans)
    return {
        "n_words": words.counts(),
        "n_hit": arrays.sums(end - start, spans_per_row),
        "hit_words": spans.build_span_lists(
            arrays.lengths_to_offsets(spans_per_row), start, end
        ),
        "hit_chars": spans.build_span_lists(
            arrays.lengths_to_offsets(spans_per_row), *char_spans
        ),
        "item_ids": [sorted(ids) for ids in item_ids],
    }


def _character_offsets(
    texts: pa.Array, row: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    data, text_offsets = concat_text_bytes(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    count_before_text = np.searchsorted(continuation_offsets, text_offsets[row])
    count_before_offset = np.searchsorted(
        continuation_offsets, text_offsets[row] + byte_offsets
    )
    return byte_offsets - (count_before_offset - count_before_text)
