"""Replay historical data through a streaming job to see what it would have produced."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from bondrecon.operators.stacking import union_with_label
from bondrecon.storage.files import StoragePath
from bondrecon.storage.formats import write_concurrently
from bondrecon.storage.scratch import create_scratch_dir
from bondrecon.streaming.job import StreamJob, read_parquet_stream


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], num_deliveries: int = 3
) -> DataFrame:
    """Replay all rows of ``tables`` through a new ``job`` in arrival order and return its result.

    Rows are written unchanged, in roughly equal deliveries of any number of files. The job stops
    after each delivery and resumes from its checkpoint, as it would when run by a scheduler.
    """
    spark = job.spark
    time_filters = _build_time_range_filters(
        union_with_label(tables), job.arrival_column, num_deliveries
    )
    staging_dir = StoragePath(spark, create_scratch_dir(spark, "deliveries"))
    write_concurrently(
        {
            f"{staging_dir.path}/{name}-{index}": df.filter(time_filter)
            for name, df in tables.items()
            for index, time_filter in enumerate(time_filters)
        }
    )

    landing_dirs = {
        name: StoragePath(spark, create_scratch_dir(spark, name)) for name in tables
    }
    streams = {
        name: read_parquet_stream(spark, folder.path, name)
        for name, folder in landing_dirs.items()
    }
    for index in range(len(time_filters)):
        for name, folder in landing_dirs.items():
            (staging_dir / f"{name}-{index}").move_to(folder / str(index))
        job.catch_up(streams)
    return job.read()


def _build_time_range_filters(
    df: DataFrame, time_column: str, num_ranges: int
) -> list[Column]:
    """Return filters for up to ``num_ranges`` time ranges that together cover all rows."""
    if num_ranges < 2:
        raise ValueError("a replay needs at least two deliveries")
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles_expr = percentile_approx(time_column, probabilities, 100).cast(
        "array<string>"
    )
    (quantiles,) = df.agg(quantiles_expr).first()
    if not quantiles:
        return [lit(True)]
    arrival_time = col(time_column)
    bounds = [lit(quantile).cast("timestamp_ntz") for quantile in quantiles]
    inner_filters = [
        (arrival_time > start) & (arrival_time <= end)
        for start, end in pairwise(bounds)
    ]
    return [arrival_time <= bounds[0], *inner_filters, arrival_time > bounds[-1]]
