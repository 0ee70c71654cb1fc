"""Quality filtering with heuristic rules and an n-gram likelihood ratio, using only SQL functions.

The ratio follows Xie et al. (2023). Unigrams and bigrams are hashed into a fixed number of buckets,
one multinomial over these is fitted to trusted texts and one to the raw corpus, and a document's
score is the mean log ratio of its n-grams. There is no sampling and the weights are integers, so
results are deterministic regardless of summation order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bondrecon.llm.support.expressions import literal_array, let, total
from bondrecon.llm.support.frames import named, with_struct_fields
from bondrecon.llm.support.words import WORD_PATTERN, split_words

BUCKETS = 1 << 15
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_PRIOR_COUNT = 10
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.12


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log-likelihood ratios of the trusted texts to the raw corpus."""

    weights: list[int]

    @staticmethod
    def fit(
        trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
    ) -> "LikelihoodRatio":
        """Fit on all unigrams and bigrams of both corpora, with ``buckets`` buckets per order.

        Each bucket's trusted count is divided by the count expected from the raw corpus, with the
        same additive smoothing applied to both. Sparse buckets therefore have ratios near 1, and
        an empty trusted corpus makes every score 0.
        """
        trusted_counts = _bucket_counts(trusted, buckets)
        raw_counts = _bucket_counts(raw, buckets)
        scale = sum(trusted_counts) / max(sum(raw_counts), 1)
        ratios = (
            (trusted_count + _PRIOR_COUNT) / (raw_count * scale + _PRIOR_COUNT)
            for trusted_count, raw_count in zip(trusted_counts, raw_counts)
        )
        return LikelihoodRatio([round(_UNITS_PER_NAT * log(ratio)) for ratio in ratios])

    def of(self, words: Column) -> Column:
        """Return the mean log ratio of the n-grams in ``words``, or 0 if there are none."""
        weights = literal_array(self.weights)

        def sum_weights(bigram: Column) -> Column:
            buckets = _ngram_buckets(bigram["0"], bigram["1"], len(self.weights) // 2)
            return total(buckets, lambda bucket: get(weights, bucket))

        num_ngrams = 2.0 * greatest(size(words), lit(1))
        return total(_bigrams(words), sum_weights) / (num_ngrams * _UNITS_PER_NAT)


def evaluate_quality(
    docs: DataFrame, ratio: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each full ``text`` independently, without a shuffle. Add or replace these columns:

    * ``n_words`` and ``word_chars``: number of words and of code points in those words
    * ``n_symbols``: number of characters matching ``SYMBOLS``
    * ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line
    * ``n_repeat_words``: number of words covered by a trigram that repeats within the text
    * ``base_failed``: whether the text has too few words or too many repeated words
    * ``log_ratio``: mean log-likelihood ratio of the text's n-grams
    * ``kept``: whether the text passes the base rules and its ratio meets the threshold

    Null text is treated as empty: all counts are 0 and it fails. Identical texts get identical
    results.
    """
    text = coalesce("text", lit(""))

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_words(words),
        }
        long_counts = {name: count.cast("long") for name, count in counts.items()}
        return struct(*named(long_counts), ratio.of(words).alias("log_ratio"))

    def apply_rules(metrics: Column) -> Column:
        failed = (metrics["n_words"] < rules.min_words) | (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        accepted = ~failed & (metrics["log_ratio"] >= rules.min_log_ratio)
        return metrics.withField("base_failed", failed).withField("kept", accepted)

    return with_struct_fields(
        docs, let(let(split_words(text), compute_metrics), apply_rules)
    )


def _bigrams(words: Column) -> Column:
    """Pair each word (field ``0``) with the next (field ``1``, null for the last word)."""
    next_words = F.slice(words, 2, size(words))
    return arrays_zip(F.slice(words, 1, size(words)), next_words)


def _ngram_buckets(word: Column, next_word: Column, buckets: int) -> Column:
    """Hash the unigram and bigram into separate bucket ranges so that bigrams do not dominate."""
    unigram_id, bigram_id = (
        pmod(F.hash(*ngram), buckets) for ngram in ([word], [word, next_word])
    )
    return array(unigram_id, bigram_id + buckets)


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    words = docs.select(split_words(col("text")).alias("words"))
    bigrams = words.select(inline(_bigrams(col("words"))))
    ngrams = bigrams.select(
        explode(_ngram_buckets(col("0"), col("1"), buckets)).alias("bucket")
    )
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(2 * buckets)]


def _repeated_words(words: Column) -> Column:
    """Count words in repeated windows, finding candidates by hash and verifying them by text."""

    def get_window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    last_start = size(words) - REPEAT_WINDOW
    hashed = transform(sequence(lit(0), last_start), pack_hash_and_start)
    candidates = _filter_duplicate_keys(hashed, lambda packed: shiftright(packed, 32))
    repeats = _filter_duplicate_keys(
        transform(candidates, unpack_window), lambda window: window["text"]
    )
    covered = transform(
        repeats["start"], lambda pos: sequence(pos, pos + (REPEAT_WINDOW - 1))
    )
    return when(last_start > 0, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` is not unique. Items must sort primarily by that key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_neighbour)

    return let(sort_array(items), find_adjacent_duplicates)
