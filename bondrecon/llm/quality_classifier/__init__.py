"""A text quality classifier: a small calibrated network trained on random-indexing word vectors."""
