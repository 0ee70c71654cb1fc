"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

# Hashes are split into 2 ** _RANGE_BITS range buckets, so each sort covers one bucket of a stratum.
_RANGE_BITS = 14


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ``1 / one_in`` of each stratum's unique ``key`` values, rounded up.

    Returns ``stratum``, ``draw_no``, ``stratum_size`` and ``key``; null is its own stratum. Keys
    with the lowest seeded hashes are selected, so the result does not depend on row order.
    Rows are first counted per hash bucket, so only the few buckets in the sample need sorting.
    """
    key_hash = xxhash64(lit(seed), key)
    bucket = struct(stratum, shiftright(key_hash, 64 - _RANGE_BITS).alias("lot_range"))
    hashed = df.select(key, key_hash.alias("lot"), bucket.alias("cell"))

    stratum_window = Window.partitionBy(f"cell.{stratum}")
    cumulative_count = F.sum("count").over(stratum_window.orderBy("cell.lot_range"))
    bucket_counts = hashed.groupBy("cell").count()
    bucket_counts = bucket_counts.select(
        "cell",
        F.sum("count").over(stratum_window).alias("stratum_size"),
        (cumulative_count - col("count")).alias("lower_lots"),
    )

    sample_size = ceil(col("stratum_size") / one_in)
    rank_in_bucket = row_number().over(Window.partitionBy("cell").orderBy("lot", key))
    return (
        hashed.join(bucket_counts.filter(col("lower_lots") < sample_size), "cell")
        .withColumn("draw_no", col("lower_lots") + rank_in_bucket)
        .filter(col("draw_no") <= sample_size)
        .select(f"cell.{stratum}", "draw_no", "stratum_size", key)
    )
