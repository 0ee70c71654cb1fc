"""An exact unigram model with additive smoothing, used as the baseline for n-gram models.

Frequent words are looked up in a broadcast table. The long tail of the vocabulary grows with the
corpus, so it stays hash-partitioned and each batch requests counts for its distinct rare words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, octet_length, zeroifnull

from bondrecon.llm.language_model import askers
from bondrecon.llm.support import arrays, frames
from bondrecon.llm.support.frames import Columns
from bondrecon.llm.support.packets import (
    BUCKET_SIZE,
    Chunk,
    PacketLayout,
    Records,
    BucketShuffle,
    choose_bucket_count,
)
from bondrecon.llm.support.words import (
    LOWERCASE_TABLE,
    SPACE,
    TokenizedBatch,
    to_binary_array,
    concat_text_bytes,
)

SMOOTHING = 0.1

# A frequent word exceeds 1 / MAX_FREQUENT_WORDS of all tokens, so at most this many can qualify.
MAX_FREQUENT_WORDS = 1 << 21
_MAX_FREQUENT_BYTES = 32

# Each task pre-aggregates about this many tokens before emitting partial counts.
_MAX_BUFFERED_TOKENS = 1 << 21
_TYPICAL_BYTES_PER_COUNT = 32

# Indices of the tokens that reach a given byte offset, and their next eight bytes, zero-padded.
_ByteChunks = tuple[np.ndarray | slice, np.ndarray]
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# One row per batch of texts: partial sums over the frequent words, and the remaining tokens as ids
# into the ``rare`` dictionary, which has ``kinds`` entries.
_BATCH_SCHEMA = (
    "row_id binary, row_digest binary, tokens binary, known binary, logs binary, "
    "ids binary, kinds long, rare binary, rare_lengths binary"
)
_COUNT_PACKETS = PacketLayout(n=np.int64, token=bytes)
_REQUEST_PACKETS = PacketLayout(asker=np.int64, id=np.int32, token=bytes)
_RESPONSE_PACKETS = PacketLayout(asker=np.int64, id=np.int32, n=np.int64)
_SUMS_SCHEMA = f"{frames.TEXT_KEY}, n_tokens long, n_known long, logs double"


def score_unigrams(
    docs: DataFrame,
    training: DataFrame,
    smoothing: float = SMOOTHING,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score each ``text`` using exact token counts from all ``training`` rows.

    Tokens are ASCII-lowercased words plus an end token; a null text is treated as empty. Given a
    token's count ``c``, ``N`` total tokens and vocabulary size ``V``, add or replace these columns:

    * ``n_tokens``, and ``n_known`` for tokens with ``c > 0``
    * ``train_tokens``: ``N``
    * ``base_score``: the sum of ``log10((c + smoothing) / (N + smoothing * (V + 1)))``

    Duplicate rows are each counted and get identical scores.
    """
    counts = _build_token_counts(training.select("text"))
    num_tokens, vocab_size = counts.agg(zeroifnull(F.sum("n")), F.count("*")).first()

    is_short = length("token") <= _MAX_FREQUENT_BYTES
    is_frequent = (col("n") > num_tokens / max_frequent_words) & is_short
    frequent_table = docs.sparkSession.sparkContext.broadcast(
        _Frequent.of(counts.filter(is_frequent).toArrow())
    )
    keyed_df = docs.select(*frames.named(frames.text_key()), "text")
    score_fn = partial(_score_frequent, frequent=frequent_table, smoothing=smoothing)
    with askers.numbered(
        frames.map_texts(keyed_df, score_fn, _BATCH_SCHEMA)
    ) as batches:
        sums = _with_rare_words(batches, counts, vocab_size, smoothing)

    key_cols = list(frames.text_key())
    normaliser = col("n_tokens") * log10(num_tokens + smoothing * (vocab_size + 1))
    scores = sums.dropDuplicates(key_cols).select(
        *(*key_cols, "n_tokens", "n_known"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        (col("logs") - normaliser).alias("base_score"),
    )
    return frames.join_results(docs, scores, **frames.text_key())


@dataclass(frozen=True)
class _Frequent:
    """A hash table of frequent words. On a collision, the less frequent word is treated as rare."""

    slots: np.ndarray
    spellings: np.ndarray  # one row per 8-byte chunk, one column per word
    counts: np.ndarray

    @staticmethod
    def of(words: pa.Table) -> "_Frequent":
        """Build the table from ``token`` and count ``n``. Word id 0 is reserved for all other words."""
        words = words.sort_by([("n", "descending"), ("token", "ascending")])
        tokens = words["token"].combine_chunks()
        word_ids = np.arange(1, len(words) + 1)
        word_bytes = np.zeros((_MAX_FREQUENT_BYTES // 8, len(words) + 1), np.uint64)
        byte_chunks = list(_iter_byte_chunks(tokens))
        slots = np.zeros(4 << len(words).bit_length(), np.int32)
        for row, (indices, values) in zip(word_bytes, byte_chunks):
            row[word_ids[indices]] = values
        occupied_slots, first_indices = np.unique(
            _hash_to_slot(byte_chunks, len(slots)), return_index=True
        )
        slots[occupied_slots] = word_ids[first_indices]
        return _Frequent(slots, word_bytes, np.append(0, words["n"].to_numpy()))

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's word id, or 0 if absent. Only a token's last byte is a space, so
        matching bytes imply matching lengths."""
        byte_chunks = list(_iter_byte_chunks(tokens))
        word_ids = self.slots.take(_hash_to_slot(byte_chunks, len(self.slots))).astype(
            np.int64
        )
        for row, (indices, values) in zip(self.spellings, byte_chunks):
            word_ids[indices] *= row.take(word_ids[indices]) == values
        return word_ids


def _iter_byte_chunks(tokens: pa.Array) -> Iterator[_ByteChunks]:
    """Yield the first ``_MAX_FREQUENT_BYTES`` of each token in 8-byte chunks. The end token is
    encoded as a space."""
    data, offsets = concat_text_bytes(tokens)
    view = arrays.sliding_uint64_view(np.append(data, np.uint8(0)))
    lengths = np.diff(offsets)
    for start in range(0, _MAX_FREQUENT_BYTES, 8):
        indices = np.flatnonzero(lengths > start) if start else slice(None)
        remaining = lengths[indices] - start
        values = view[offsets[:-1][indices] + start] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        values[remaining == 0] = SPACE
        yield indices, values


def _hash_to_slot(byte_chunks: list[_ByteChunks], num_slots: int) -> np.ndarray:
    hashes = np.zeros_like(byte_chunks[0][1])
    for indices, values in byte_chunks:
        hashes[indices] = (hashes[indices] + values) * arrays.GOLDEN_RATIO_64
    return (hashes >> 65 - num_slots.bit_length()).view(np.int64)


def _build_token_counts(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its count ``n``."""
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    shuffle = BucketShuffle(
        _COUNT_PACKETS, choose_bucket_count(total_bytes / _TYPICAL_BYTES_PER_COUNT)
    )
    partial_counts = frames.map_batches(
        texts, partial(_count_tokens, shuffle=shuffle), _COUNT_PACKETS.ddl
    )
    return frames.stage(
        shuffle.reduce(partial_counts, _merge_counts, "token binary, n long")
    )


def _with_rare_words(
    batches: DataFrame, counts: DataFrame, vocab_size: int, smoothing: float
) -> DataFrame:
    """Look up rare words in ``counts`` and return each text's totals as a ``_SUMS_SCHEMA`` row."""
    num_batches, num_requests = batches.agg(
        F.count("*"), zeroifnull(F.sum("kinds"))
    ).first()
    num_buckets = choose_bucket_count(vocab_size + num_requests)
    router = askers.WayHome.of(_RESPONSE_PACKETS, num_batches)
    count_shuffle = BucketShuffle(_COUNT_PACKETS, num_buckets)
    request_shuffle = BucketShuffle(_REQUEST_PACKETS, num_buckets)
    responses = askers.cogroup_buckets(
        count_shuffle.route(
            frames.map_batches(
                counts, partial(_pack_counts, shuffle=count_shuffle), _COUNT_PACKETS.ddl
            )
        ),
        request_shuffle.route(
            frames.map_rows(
                batches,
                partial(_pack_requests, shuffle=request_shuffle),
                _REQUEST_PACKETS.ddl,
            )
        ),
        num_buckets,
        partial(_serve_requests, home=router),
        _RESPONSE_PACKETS.ddl,
    )
    # Responses reference words by id. Spark cannot prune the word bytes and would shuffle them again.
    pruned_batches = batches.drop("rare", "rare_lengths")
    (sums,) = router.deliver(
        pruned_batches,
        responses,
        partial(_score_rare, smoothing=smoothing),
        _SUMS_SCHEMA,
    )
    return frames.stage(sums)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and the token count per text. The end token is the empty string."""
    words = TokenizedBatch.split(texts, LOWERCASE_TABLE)
    text_ends = words.text_offsets[1:]
    offsets = np.insert(words.offsets, text_ends, words.offsets[text_ends])
    return to_binary_array(words.data, offsets), words.counts() + 1


def _count_tokens(
    batches: Iterator[pa.RecordBatch], shuffle: BucketShuffle
) -> Iterator[Columns]:
    def count_and_pack(token_arrays: list[pa.Array]) -> Columns:
        tokens, counts = pa.chunked_array(token_arrays).value_counts().flatten()
        return _pack_by_token(tokens, {"n": counts.to_numpy()}, shuffle)

    buffered: list[pa.Array] = []
    for batch in frames.rebatch_by_text_size(batches):
        if sum(map(len, buffered)) > _MAX_BUFFERED_TOKENS:
            yield count_and_pack(buffered)
            buffered = []
        buffered.append(_tokenize(batch["text"])[0])
    if buffered:
        yield count_and_pack(buffered)


def _merge_counts(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    partial_counts = []
    for packets, has_more in chunks:
        counts = _COUNT_PACKETS.unpack(packets, *partial_counts)
        encoded = counts["token"].dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts["n"])
        partial_counts = [{"token": encoded.dictionary, "n": totals.astype(np.int64)}]
        if not has_more:
            yield partial_counts.pop()


def _score_frequent(
    batch: pa.RecordBatch, frequent: Broadcast, smoothing: float
) -> Columns:
    tokens, lengths = _tokenize(batch["text"])
    word_ids = frequent.value.places(tokens)
    rare_tokens = tokens.take(np.flatnonzero(word_ids == 0)).dictionary_encode()
    log_counts = np.append(0, np.log10(frequent.value.counts[1:] + smoothing))
    fields = {
        "row_id": batch["row_id"],
        "row_digest": batch["row_digest"],
        "tokens": lengths,
        "known": arrays.sums(word_ids > 0, lengths),
        "logs": arrays.sums(log_counts.take(word_ids), lengths),
        "ids": rare_tokens.indices,
        "rare": concat_text_bytes(rare_tokens.dictionary)[0],
        "rare_lengths": pc.binary_length(rare_tokens.dictionary),
    }
    return askers.pack_row(fields) | {"kinds": [len(rare_tokens.dictionary)]}


def _pack_by_token(
    tokens: pa.Array, records: Records, shuffle: BucketShuffle
) -> Columns:
    """Pack ``records`` into shuffle packets, bucketed by token hash."""
    data, offsets = concat_text_bytes(tokens, b" ")
    hashes = TokenizedBatch(
        data, offsets, np.array([0, len(tokens)]), offsets[1:] - 1
    ).hashes()
    return shuffle.pack(shuffle.bucket_of(hashes), records | {"token": tokens})


def _pack_counts(
    batches: Iterator[pa.RecordBatch], shuffle: BucketShuffle
) -> Iterator[Columns]:
    for batch in frames.rebatch(batches, BUCKET_SIZE):
        yield _pack_by_token(batch["token"], {"n": batch["n"].to_numpy()}, shuffle)


def _pack_requests(row: Columns, shuffle: BucketShuffle) -> Columns:
    offsets = arrays.lengths_to_offsets(np.frombuffer(row["rare_lengths"], np.int32))
    requests = {
        "asker": np.full(row["kinds"], row["asker"]),
        "id": np.arange(row["kinds"]),
    }
    return _pack_by_token(
        to_binary_array(np.frombuffer(row["rare"], np.uint8), offsets),
        requests,
        shuffle,
    )


def _serve_requests(
    _: int,
    counted: pa.RecordBatch,
    asked: Iterable[pa.RecordBatch],
    home: askers.WayHome,
) -> Iterator[Columns]:
    """Look up requested tokens by exact match and yield their counts, skipping unknown tokens."""
    counts = _COUNT_PACKETS.unpack(counted)
    for requests in map(_REQUEST_PACKETS.unpack, asked):
        count_indices = (
            pc.index_in(requests["token"], counts["token"]).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(count_indices >= 0)
        responses = {name: requests[name].take(matched) for name in ("asker", "id")}
        yield home.pack(
            responses | {"n": counts["n"].take(count_indices.take(matched))}
        )


def _score_rare(row: Columns, answers: Records, smoothing: float) -> Columns:
    num_tokens, num_frequent = (
        np.frombuffer(row[name], np.int64) for name in ("tokens", "known")
    )
    counts = np.zeros(row["kinds"], np.int64)
    counts[answers["id"]] = answers["n"]
    counts = counts.take(np.frombuffer(row["ids"], np.int32))
    num_rare = num_tokens - num_frequent
    return askers.unpack_text_keys(row) | {
        "n_tokens": num_tokens,
        "n_known": num_frequent + arrays.sums(counts > 0, num_rare),
        "logs": np.frombuffer(row["logs"])
        + arrays.sums(np.log10(counts + smoothing), num_rare),
    }
