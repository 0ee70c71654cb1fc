"""Helpers to transform and union named DataFrames, such as one per feed."""

from collections.abc import Callable, Hashable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def transform_feeds(
    feeds: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Apply ``transform`` to each feed separately, preserving feed names and order."""
    return {name: transform(feed) for name, feed in feeds.items()}


def union_with_label(
    dfs: Mapping[Hashable, DataFrame], label: str = "feed"
) -> DataFrame:
    """Union ``dfs`` with their name in a leading ``label`` column; missing columns are null."""
    if not dfs:
        raise ValueError(f"there is no {label} to stack")
    labelled = (df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
