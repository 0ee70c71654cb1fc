"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bondrecon.session import setting
from bondrecon.storage.files import StoragePath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_CONF, "") or _create_local_temp_dir(spark)
        )
    return sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return (
        StoragePath(spark, Path(tempfile.gettempdir()).as_uri())
        .temporary_folder("bondrecon")
        .path
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that all executors can access for the lifetime of the session."""
    return StoragePath(spark, get_shared_dir(spark)).temporary_folder(prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, which helps with
    iterative algorithms and with choosing between a broadcast join and a shuffle join.
    """
    return _write_and_reload(create_scratch_dir(df.sparkSession, "step"), df)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit; read the result only within the context."""
    spark = df.sparkSession
    with StoragePath(spark, get_shared_dir(spark)).short_lived_folder(
        "step"
    ) as scratch_dir:
        yield _write_and_reload(scratch_dir.path, df)


def _write_and_reload(scratch_dir: str, df: DataFrame) -> DataFrame:
    path = f"{scratch_dir}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin_partitions(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so its partitioning and row order survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lost partitions are recomputed from its lineage."""
    # Let AQE coalesce; otherwise even a tiny result has a partition and file per shuffle partition.
    with setting(df.sparkSession, _CACHED_PLAN_PARTITIONING_CONF, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
