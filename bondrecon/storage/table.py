"""A Parquet table with atomic, partition-level updates for merges and streaming writes."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from bondrecon.functions.text import quoted
from bondrecon.session import get_shuffle_partitions
from bondrecon.storage.files import StoragePath
from bondrecon.storage.revisions import Manifest, RevisionStore

Partitions = Collection[date | int]

# Tiered compaction: this many directories in the same partition and level are merged into one.
FOLDERS_PER_COMPACTION = 16


class Table:
    """A table stored under ``path``, optionally partitioned by the column ``partition_by``.

    That column must hold non-null dates or small integers, so its values can always be collected.

    Every write is atomic and may carry an increasing ``load`` ID. The data and ID are committed
    together, making the write idempotent: a load that is replayed after a restart is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._revisions = RevisionStore(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._revisions.current())

    def last_load(self) -> int | None:
        """Return the ID of the last committed load."""
        return self._revisions.current().get("load")

    def has_applied(self, load: int | None) -> bool:
        """Return whether ``load`` has already been applied."""
        last_load = None if load is None else self.last_load()
        return last_load is not None and load <= last_load

    def dates(self) -> list[date]:
        """Return the sorted dates that have rows. The table must be partitioned by date."""
        return sorted(
            {
                date.fromisoformat(_parse_partition_value(name))
                for name in self._folders()
            }
        )

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return col(self.partition_by)

    def partitions_in(self, df: DataFrame) -> list[date | int]:
        """Collect the distinct partition values of the rows in ``df``."""
        return [row[0] for row in df.select(self.partition()).distinct().collect()]

    def read(
        self, partitions: Partitions | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions`` without listing the others.

        If the table does not exist and ``like`` is given, return an empty DataFrame with its schema.
        """
        manifest = self._revisions.current()
        if not manifest and like is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(manifest["schema"]) if manifest else like.schema
        return self._scan(
            _prune_partition_dirs(manifest.get("folders", []), partitions), schema
        )

    def append(self, df: DataFrame, load: int | None = None) -> None:
        """Append ``df``, then compact any directories that have reached the compaction threshold.

        The number of directories per partition and the write amplification thus grow only
        logarithmically with the number of appends. Compaction does not change the data.
        """
        self.replace(df, (), load)
        while dirs_to_compact := _select_dirs_to_compact(self._revisions.current()):
            self._compact(dirs_to_compact)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        load: int | None = None,
    ) -> None:
        """Overwrite the table, or only ``partitions``, with ``df``, which may read from this table.

        Rows of ``df`` that belong to other partitions are appended.
        """
        if self.has_applied(load):
            return
        with self._revisions.write() as (revision, manifest):
            dirs = manifest.get("folders", [])
            retained_dirs = sorted(
                set(dirs).difference(_prune_partition_dirs(dirs, partitions))
            )
            if retained_dirs:
                self._check_columns(df.schema, StructType.fromJson(manifest["schema"]))
            manifest.update(self._layout(), schema=df.schema.jsonValue())
            manifest["folders"] = retained_dirs + self._save(df, revision)
            if load is not None:
                manifest["load"] = load

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: int | None = None,
    ) -> None:
        """Union ``df`` with its partitions' existing rows, apply ``combine`` and overwrite them.

        Other partitions are neither read nor rewritten, regardless of the batch size.
        """
        if not self.has_applied(load):
            partitions = self.partitions_in(df)
            self.replace(
                combine(df.unionByName(self.read(partitions, like=df))),
                partitions,
                load,
            )

    def superseded(self) -> list[str]:
        """List the revision directories that are no longer referenced, for retention cleanup."""
        finished = self._revisions.finished()
        referenced = {
            name.split("/")[0]
            for name in self._revisions.current().get("folders", finished)
        }
        return [f"{self.path}/{name}" for name in finished if name not in referenced]

    def _folders(self) -> list[str]:
        return self._revisions.current().get("folders", [])

    def _scan(self, dirs: list[str], schema: StructType) -> DataFrame:
        if not dirs:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        paths = (f"{self.path}/{name}" for name in dirs)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*map(quoted, schema.names))

    def _compact(self, input_dirs: list[str]) -> None:
        with self._revisions.write() as (revision, manifest):
            df = self._scan(input_dirs, StructType.fromJson(manifest["schema"]))
            output_dirs = self._save(
                df if self.partition_by else df.hint("rebalance"), revision
            )
            levels = manifest.get("compactions", {})
            levels |= dict.fromkeys(output_dirs, levels.get(input_dirs[0], 0) + 1)
            dirs = manifest["folders"] = sorted(
                {*manifest["folders"], *output_dirs} - set(input_dirs)
            )
            manifest["compactions"] = {
                name: levels[name] for name in dirs if name in levels
            }

    def _layout(self) -> dict[str, int]:
        return {}

    def _check_columns(self, new: StructType, stored: StructType) -> None:
        if {(f.name, f.dataType) for f in new} != {
            (f.name, f.dataType) for f in stored
        }:
            raise ValueError(
                f"{self.path} holds {stored.simpleString()}, not {new.simpleString()}"
            )

    def _save(self, df: DataFrame, revision: str) -> list[str]:
        target = f"{self.path}/{revision}"
        column = self.partition_by
        if column is None:
            df.write.parquet(target)
            return [revision]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = df.withColumn(column, self.partition()).hint(
            "rebalance", column
        )
        rebalanced_df.write.partitionBy(column).parquet(target)
        entries = StoragePath(self.spark, target).names()
        return [f"{revision}/{name}" for name in entries if name.startswith(column)]


class BucketedTable(Table):
    """A table hash-partitioned by ``keys``, so accessing a few keys touches only a few buckets.

    The number of ``buckets``, by default the session's shuffle partitions, is fixed by the first
    write. The bucket column is not part of the schema, and a plain ``Table`` can read the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, path, "key_bucket")
        self.keys = keys
        stored_buckets = self._revisions.current().get("buckets")
        self.buckets = stored_buckets or buckets or get_shuffle_partitions(spark)

    def partition(self) -> Column:
        return pmod(xxhash64(*self.keys), self.buckets)

    def rows_near(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Read all rows from the buckets that the keys in ``df`` hash to."""
        return self.read(self.partitions_in(df), like)

    def _layout(self) -> dict[str, int]:
        return {"buckets": self.buckets}


def _parse_partition_value(partition_dir: str) -> str:
    return partition_dir.rpartition("=")[2]


def _select_dirs_to_compact(manifest: Manifest) -> list[str]:
    """Return the directories that are due for compaction at the lowest eligible level."""
    levels = manifest.get("compactions", {})
    dirs = manifest["folders"]
    groups = {name: (levels.get(name, 0), name.partition("/")[2]) for name in dirs}
    eligible = {
        group
        for group, n in Counter(groups.values()).items()
        if n >= FOLDERS_PER_COMPACTION
    }
    min_level = min((level for level, _ in eligible), default=None)
    return [
        name
        for name, group in groups.items()
        if group in eligible and group[0] == min_level
    ]


def _prune_partition_dirs(dirs: list[str], partitions: Partitions | None) -> list[str]:
    selected = None if partitions is None else set(map(str, partitions))
    return [
        name
        for name in dirs
        if selected is None or _parse_partition_value(name) in selected
    ]
