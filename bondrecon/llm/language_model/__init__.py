"""Text scoring with a Bloom filter n-gram model and an exact unigram baseline."""
