"""Prepare text corpora for language model training: extract, score, deduplicate and mix."""

from pyspark import cloudpickle

import bondrecon

# Pickle task code by value so executors only need the library's dependencies, not the library.
cloudpickle.register_pickle_by_value(bondrecon)
