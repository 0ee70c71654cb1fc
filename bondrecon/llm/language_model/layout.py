"""Partitioning of n-gram counts across Bloom filter segments.

An n-gram is co-located with its context. The task that counts a segment's n-grams can therefore
also count each context's distinct followers and set all of the segment's bits locally. The
exception is a *hot* context, whose n-grams are spread across all segments to avoid skew.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from bondrecon.llm.language_model import bloom
from bondrecon.llm.support.arrays import mix64

# The hot context index has at least 2**_SPARE_BITS slots per entry.
_SPARE_BITS = 6


@dataclass(frozen=True)
class FilterKeys:
    """Bloom filter keys for ``ngrams`` and their ``contexts``.

    ``crowd`` is each context's index among the hot contexts, or -1 if it is not hot.
    """

    ngrams: np.ndarray
    contexts: np.ndarray
    crowd: np.ndarray


@dataclass(frozen=True)
class SegmentLayout:
    """The number of ``segments`` and the hot context hashes (``crowded``), sorted as int64."""

    segments: int
    crowded: np.ndarray

    def word_keys(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the filter keys for unigram hashes."""
        return mix64(word_hashes)

    def keys(self, ngrams: np.ndarray, contexts: np.ndarray) -> FilterKeys:
        """Return the filter keys for n-gram and context hashes. A unigram is its own context."""
        ngram_keys = mix64(ngrams)
        context_keys = mix64(contexts)
        hot_idx = self._crowd(contexts)
        colocate = (hot_idx < 0) & (ngrams != contexts)
        return FilterKeys(
            np.where(
                colocate,
                bloom.beside(ngram_keys, context_keys, self.segments),
                ngram_keys,
            ),
            context_keys,
            hot_idx,
        )

    def in_part(
        self, ngrams: np.ndarray, contexts: np.ndarray, part: range
    ) -> np.ndarray:
        """Return a mask of n-grams whose segment is in ``part``. A unigram is its own context."""
        partition_hashes = ngrams - contexts
        partition_hashes *= self._search(contexts)[1]
        partition_hashes += contexts
        return bloom.in_part(mix64(partition_hashes), part, self.segments)

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The hot context index: hash-to-slot shift, slot start offsets and sorted hashes."""
        slot_bits = len(self.crowded).bit_length() + _SPARE_BITS
        hot_hashes = np.append(self.crowded.view(np.int64), np.iinfo(np.int64).max)
        return (
            64 - slot_bits,
            np.searchsorted(hot_hashes, np.arange(1 << slot_bits) << 64 - slot_bits),
            hot_hashes,
        )

    def _search(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's insertion index among the hot contexts, and a membership mask."""
        (shift, slot_offsets, hot_hashes), targets = self._directory, contexts.view(
            np.int64
        )
        indices = slot_offsets.take((contexts >> shift).view(np.int64))
        candidates = hot_hashes.take(indices)
        collisions = np.flatnonzero(candidates < targets)
        indices[collisions] = np.searchsorted(hot_hashes, targets[collisions])
        candidates[collisions] = hot_hashes[indices[collisions]]
        return indices, candidates == targets

    def _crowd(self, contexts: np.ndarray) -> np.ndarray:
        indices, is_hot = self._search(contexts)
        return (indices + 1) * is_hot - 1
