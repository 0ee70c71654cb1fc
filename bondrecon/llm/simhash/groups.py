"""Group near-duplicate documents and deduplicate a corpus to one document per group."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bondrecon.llm.simhash.fingerprint import SHINGLE_WORDS, fingerprint
from bondrecon.llm.simhash.gray_index import SHARD_SIZE, merge_sets, find_spanning_edges
from bondrecon.llm.support import frames
from bondrecon.llm.support.spans import document_key
from bondrecon.operators.graphs import connected_components
from bondrecon.operators.skew import skew_join

MAX_DISTANCE = 3

_LINKS_PER_TASK = 1 << 20


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, text ``version``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts that are null or
    have no words share fingerprint zero and therefore one group. Texts may have any length. Rows
    with duplicate ids are each grouped by their own text. Rows with a null id are not grouped and
    get a null ``component_id``. Other columns are ignored.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = frames.stage(
        docs.select(*frames.named(document_key()), fingerprint_col)
    )
    distinct_df = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    grouped = fingerprints.join(
        fingerprint_groups(distinct_df, max_distance), "fingerprint", "left"
    )
    component_id = when(col("doc_id").isNotNull(), col("component_id"))
    return grouped.select(*fingerprints.columns, component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` group, with all columns.

    If several rows in a group share that id, only one is kept. All rows with a null id are kept.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    canonical = frames.stage(
        groups.filter("doc_id = component_id").select("doc_id", "version")
    )
    join_keys = [frames.temp_column_name() for _ in canonical.columns]
    keyed = docs.withColumns(dict(zip(join_keys, document_key().values())))
    deduped = (
        keyed.join(canonical.toDF(*join_keys), join_keys, "semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )
    return deduped.union(docs.filter(col("doc_id").isNull()))


def fingerprint_groups(
    distinct_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's smallest ``doc_id``, as ``component_id``."""
    distinct_df = frames.stage(distinct_df)
    edges = frames.stage(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance, shard_size)
    )
    labels = _component_labels(edges).toDF("fingerprint", "label")
    labelled = frames.stage(skew_join(distinct_df, labels, ["fingerprint"], "left"))
    connected = labelled.filter("label IS NOT NULL")
    component_ids = connected.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    singletons = labelled.filter("label IS NULL").select("fingerprint", "doc_id")
    assigned = skew_join(connected, component_ids, ["label"]).select(
        "fingerprint", "component_id"
    )
    return frames.stage(assigned.union(singletons))


def _component_labels(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with its component. Each task first contracts its edges into
    star graphs; global connected components runs only if two stars share a node."""
    coalesced = edges.coalesce(edges.count() // _LINKS_PER_TASK + 1)
    stars = frames.stage(
        frames.map_batches(
            coalesced, _contract_local_components, "node long, centre long"
        ).distinct()
    )
    shared_nodes = stars.groupBy("node").count().filter("count > 1")
    return stars if shared_nodes.isEmpty() else connected_components(stars)


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[frames.Columns]:
    for edges in frames.rebatch(batches, _LINKS_PER_TASK):
        endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        merge_sets(roots, *endpoints.reshape(2, -1))
        yield {"node": nodes, "centre": nodes[roots]}
