"""Near-duplicate document grouping using SimHash fingerprints and a Gray-order index."""
