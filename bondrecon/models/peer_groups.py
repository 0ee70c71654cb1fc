"""Cluster bonds into peer groups by size, spread and risk."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from bondrecon.storage.scratch import materialize

_FEATURE_SOURCE_COLUMNS = {
    "size": "principal_amount",
    "spread": "annual_spread_pct",
    "risk": "expected_loss_pct",
}
_FEATURE_COLUMNS = list(_FEATURE_SOURCE_COLUMNS)

# Squared distances below this are floating-point error from averaging identical points.
_DISTANCE_EPSILON = 1e-20


def assign_peer_groups(
    bonds: DataFrame, num_groups: int = 8, seed: int = 1
) -> DataFrame:
    """Return each bond's ``peer_group`` and its ``squared_distance`` to the group centroid.

    Runs k-means on the standardised logarithms of principal, spread and expected loss. Bonds are
    excluded unless all three are positive. The result has fewer than ``num_groups`` groups only
    when there are fewer distinct points than that.
    """
    log_features = (
        log(column).alias(feature)
        for feature, column in _FEATURE_SOURCE_COLUMNS.items()
    )
    features_df = bonds.select("instrument_id", *log_features).dropna()
    scaled_df = _standardise(materialize(features_df))
    scaled_df = scaled_df.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    )

    if scaled_df.isEmpty():
        clustered_df = scaled_df.withColumn("peer_group", lit(0))
    else:
        model = KMeans(k=num_groups, seed=seed, predictionCol="peer_group").fit(
            scaled_df
        )
        clustered_df = _fill_empty_clusters(model.transform(scaled_df), num_groups)
    return _with_centroid_distance(clustered_df).select(
        "instrument_id", "peer_group", "squared_distance"
    )


def _standardise(features_df: DataFrame) -> DataFrame:
    stats = features_df.agg(
        *(struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in _FEATURE_COLUMNS)
    ).first()
    return features_df.withColumns(
        {
            feature: (col(feature) - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                _FEATURE_COLUMNS, stats, strict=True
            )
        }
    )


def _with_centroid_distance(clustered_df: DataFrame) -> DataFrame:
    centroids = clustered_df.groupBy("peer_group").agg(
        *(avg(c).alias(f"mean_{c}") for c in _FEATURE_COLUMNS)
    )
    distance = sum((col(c) - col(f"mean_{c}")) ** 2 for c in _FEATURE_COLUMNS)
    # Safe to broadcast: there is only one row per peer group.
    return clustered_df.join(broadcast(centroids), "peer_group").withColumn(
        "squared_distance", distance
    )


def _fill_empty_clusters(clustered_df: DataFrame, num_groups: int) -> DataFrame:
    """Fill each empty k-means cluster with the point farthest from its current centroid."""
    used_groups = {
        row.peer_group for row in clustered_df.select("peer_group").distinct().collect()
    }
    for empty_group in sorted(set(range(num_groups)) - used_groups):
        farthest = (
            _with_centroid_distance(clustered_df)
            .orderBy(desc("squared_distance"), *_FEATURE_COLUMNS)
            .first()
        )
        if farthest.squared_distance < _DISTANCE_EPSILON:
            break
        is_farthest = array(*_FEATURE_COLUMNS) == array(
            *(lit(farthest[c]) for c in _FEATURE_COLUMNS)
        )
        new_group = when(is_farthest, empty_group).otherwise(col("peer_group"))
        clustered_df = clustered_df.withColumn("peer_group", new_group)
    return clustered_df
