"""Estimate distinct bond counts from monthly HyperLogLog sketches without rescanning quotes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from bondrecon.plans.feeds.daily import union_bond_day_keys

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch and a standard error under 1%.
_REGISTER_BITS = 14


def build_monthly_bond_sketches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact ``row_count`` and a mergeable ``bonds`` sketch per feed and month."""
    month = trunc("indication_date", "month").alias("month_start")
    bond_sketch = hll_sketch_agg("cusip_key", _REGISTER_BITS).alias("bonds")
    return (
        union_bond_day_keys(feeds)
        .groupBy("feed", month)
        .agg(count("*").alias("row_count"), bond_sketch)
    )


def estimate_quoted_bonds(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bonds per feed and month; subtotals use feed ``all`` or a null month."""
    totals = sketches.cube("feed", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("bonds")).alias("approx_bonds"),
    )
    return totals.fillna({"feed": "all"})
