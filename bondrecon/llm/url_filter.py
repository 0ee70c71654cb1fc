"""Allowing or blocking URLs by rules and by a logistic regression, in SQL functions only.

The regression sees the hashed character n-grams of host and path, so it also catches names that
merely resemble the labelled ones. Its weights are a constant of the plan, and judging a table of
URLs needs neither a join nor a shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from bondrecon.llm.support.expressions import literal_array, total
from bondrecon.llm.support.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_HASH_BUCKETS = 1 << 16
MAX_LABELLED_URLS = 20_000

_FIXED_POINT_SCALE = 10_000
_STEPS = 300
_LEARNING_RATE = 1.0
_MOMENTUM = 0.95
_L2 = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a lower-case ``host`` and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule covers a URL with these parts."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """The log odds of blocking: a ``bias``, and per bucket a weight in ten-thousandths."""

    bias: float
    weights: list[int]

    @staticmethod
    def fit(
        labelled: DataFrame,
        max_rows: int = MAX_LABELLED_URLS,
        buckets: int = NUM_HASH_BUCKETS,
    ) -> "UrlModel":
        """Learn from rows of a ``url`` and whether it is ``blocked``.

        Rows with a null are ignored and repeated ones count once. Of more than ``max_rows``, a
        repeatable sample of that size is used. Without any, every URL gets probability 0.5.
        """
        examples = (
            labelled.select("url", col("blocked").cast("int")).dropna().distinct()
        )
        sample = examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_rows)
        features = _hash_ngram_features(
            extract_host(col("url")), extract_path(col("url")), buckets
        )
        rows = sample.select(features, "blocked").collect()
        bias, weights = (
            _fit_logistic_regression(rows, buckets)
            if rows
            else (0.0, np.zeros(buckets))
        )
        return UrlModel(
            float(bias), np.rint(weights * _FIXED_POINT_SCALE).astype(int).tolist()
        )

    def block_probability(self, host: Column, path: Column) -> Column:
        """How likely a URL with these parts is to be one that should be blocked."""
        weights = literal_array(self.weights)

        def add_part(log_odds: Column, buckets: Column) -> Column:
            weight = (
                total(buckets, lambda bucket: get(weights, bucket)) / _FIXED_POINT_SCALE
            )
            return log_odds + weight / sqrt(greatest(size(buckets), lit(1)))

        log_odds = aggregate(
            _hash_ngram_features(host, path, len(self.weights)),
            lit(self.bias),
            add_part,
        )
        return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Give every row's ``url`` a verdict. These columns are added or replaced:

    * ``host`` and ``path``, both empty for a null URL or one without ``://``
    * ``rule``: host and path of the longest rule that fits, the first of equally long ones
    * ``block_probability``: the model's, over the whole host and path
    * ``verdict``: the rule's, or without one ``block`` if the probability exceeds ``threshold``
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fits = [(rule, rule.fits(host, path)) for rule in longest_first]
    names = (when(fit, rule.host + rule.path) for rule, fit in fits)
    verdicts = (when(fit, rule.verdict) for rule, fit in fits)
    learnt = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("rule", coalesce(*names, lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(*verdicts, learnt))
    )


def _hash_ngram_features(host: Column, path: Column, buckets: int) -> Column:
    """Two arrays, with the buckets of the host's n-grams and of the path's."""

    def of_part(part: Column, number: Column) -> Column:
        marked = concat(lit("^"), part, lit("$"))
        patterns = (lit(f"(?s)(?=(.{{{length}}})).") for length in NGRAM_LENGTHS)
        ngrams = concat(
            *(regexp_extract_all(marked, pattern, 1) for pattern in patterns)
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(number, ngram), lit(buckets))
        )

    return transform(array(host, path), of_part)


def _fit_logistic_regression(rows: list, buckets: int) -> tuple[float, np.ndarray]:
    """Minimise the regularised log loss by gradient descent with momentum."""
    parts = [part for features, _ in rows for part in features]
    sizes = np.array([len(part) for part in parts])
    example = np.repeat(np.arange(len(parts)) // 2, sizes)
    bucket = np.array([bucket for part in parts for bucket in part], int)
    value = np.repeat(np.maximum(sizes, 1) ** -0.5, sizes)
    labels = np.array([blocked for _, blocked in rows])

    parameters = np.zeros(buckets + 1)
    velocity = np.zeros(buckets + 1)
    for _ in range(_STEPS):
        log_odds = parameters[-1] + np.bincount(
            example, parameters[bucket] * value, len(rows)
        )
        errors = ((1 + np.tanh(log_odds / 2)) / 2 - labels) / len(rows)
        slopes = (
            np.bincount(bucket, errors[example] * value, buckets)
            + _L2 * parameters[:-1]
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * np.append(
            slopes, errors.sum()
        )
        parameters += velocity
    return parameters[-1], parameters[:-1]
