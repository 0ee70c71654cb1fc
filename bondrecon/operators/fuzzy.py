"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

Each reference text is split into segments. Two edits affect at most two segments, so with those
masked it equals the query text masked at about the same positions. Texts that match under a mask
form a block, and only pairs within a block are compared. Shared boilerplate can produce oversized
blocks, whose masked content is segmented and masked again until the blocks are small.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from bondrecon.operators.skew import skew_join, repartition_for_fanout
from bondrecon.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 8
_MASKS = list(combinations(range(_NUM_SEGMENTS), MAX_EDIT_DISTANCE))
# Possible length changes of the two masked segments in the query text.
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDIT_DISTANCE
]


def find_nearest_texts(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the ``find_similar_texts`` matches with the minimum distance for each query text.

    Texts with an exact match skip the fuzzy search.
    """
    query_df = query_df.toDF("sought")
    reference_df = reference_df.toDF("known")
    is_exact_match = col("sought") == col("known")
    exact_df = query_df.join(reference_df, is_exact_match).withColumn(
        "distance", lit(0)
    )
    fuzzy_df = find_similar_texts(
        query_df.join(reference_df, is_exact_match, "anti"), reference_df
    )
    rank = F.rank().over(Window.partitionBy("sought").orderBy("distance"))
    return exact_df.union(
        fuzzy_df.withColumn("rank", rank).filter("rank = 1").drop("rank")
    )


def find_similar_texts(
    query_df: DataFrame, reference_df: DataFrame, max_block_size: int = 32
) -> DataFrame:
    """Return all query/reference pairs within two edits as ``sought``, ``known`` and ``distance``.

    Both inputs must have a single column of distinct, non-null texts. A block is subdivided while
    it has more than ``max_block_size`` texts from each input, which keeps the number of comparisons
    linear in the number of texts. This setting does not affect the result.
    """
    query_df, reference_df = (
        df.toDF("text").select(
            "text", lit(0).alias("block"), col("text").alias("hidden")
        )
        for df in (query_df, reference_df)
    )
    candidates = None
    while True:
        query_df, reference_df = _refine_blocks(
            query_df, _LENGTH_DELTAS
        ), _refine_blocks(reference_df, [(0, 0)])
        # Once only two characters are masked, the alphabet size bounds the block size.
        splittable_df = reference_df.filter(length("hidden") > MAX_EDIT_DISTANCE)
        split_candidates = splittable_df.join(
            _find_oversized_blocks(query_df, max_block_size), "block", "semi"
        )
        oversized_blocks = materialize(
            _find_oversized_blocks(split_candidates, max_block_size)
        )

        # Prevent a broadcast join: Spark's size estimates miss the row fan-out from masking.
        pairs = skew_join(
            query_df.select("block", col("text").alias("sought")).hint("merge"),
            reference_df.join(oversized_blocks, "block", "anti").select(
                "block", col("text").alias("known")
            ),
            ["block"],
        )
        candidates = pairs if candidates is None else candidates.union(pairs)
        if oversized_blocks.isEmpty():
            break
        query_df = materialize(
            query_df.join(oversized_blocks, "block", "semi").distinct()
        )
        reference_df = materialize(reference_df.join(oversized_blocks, "block", "semi"))

    distance = levenshtein("sought", "known", MAX_EDIT_DISTANCE).alias("distance")
    return (
        candidates.select("sought", "known", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _find_oversized_blocks(texts: DataFrame, max_block_size: int) -> DataFrame:
    return (
        texts.groupBy("block")
        .count()
        .filter(col("count") > max_block_size)
        .select("block")
    )


def _refine_blocks(texts: DataFrame, length_deltas: list[tuple[int, int]]) -> DataFrame:
    """Derive a new blocking key for every way of masking two segments of a text's ``hidden`` part."""
    variants = (
        repartition_for_fanout(texts, "text", "block")
        .select("*", _explode_pairs(_MASKS).alias("first", "second"))
        .select(
            "*", _explode_pairs(length_deltas).alias("first_growth", "second_growth")
        )
    )
    first_delta = col("first_growth")
    total_delta = col("first_growth") + col("second_growth")
    reference_length = length("hidden") - total_delta

    def segment_start(segment: Column) -> Column:
        return (segment * reference_length / _NUM_SEGMENTS).cast("int")

    bounds = [
        lit(0),
        segment_start(col("first")),
        segment_start(col("first") + 1) + first_delta,
        segment_start(col("second")) + first_delta,
        segment_start(col("second") + 1) + total_delta,
        length("hidden"),
    ]
    parts = [
        substring("hidden", bounds[i] + 1, bounds[i + 1] - bounds[i]) for i in range(5)
    ]
    unmasked, masked = parts[0::2], parts[1::2]
    return variants.filter(
        (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4]) & (reference_length >= 0)
    ).select(
        "text",
        xxhash64("block", reference_length, "first", "second", *unmasked).alias(
            "block"
        ),
        concat(*masked).alias("hidden"),
    )


def _explode_pairs(pairs: list[tuple[int, int]]) -> Column:
    return inline(expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})"))
