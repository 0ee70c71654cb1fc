"""Bundles of named reports, partitioned by run date."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondrecon.operators.stacking import union_with_label
from bondrecon.storage.files import StoragePath
from bondrecon.storage.formats import dataset_reader, write_concurrently, write_dataset
from bondrecon.storage.revisions import Manifest, RevisionStore

ProgressCallback = Callable[[str], None]

_RUN_DATE_PREFIX = "run_date="


class ReportArchive:
    """Datasets laid out as ``root/run_date=yyyy-MM-dd/revision=.../report``.

    Each run date resolves to its last committed bundle. A rerun therefore replaces only its own
    date, even with empty reports, and a failed run leaves the current bundle unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(
        self,
        run_date: date,
        reports: Mapping[str, DataFrame],
        fmt: str = "parquet",
        progress: ProgressCallback | None = None,
    ) -> str:
        """Write ``reports`` as the bundle for ``run_date`` and return its directory.

        Reports are written concurrently by default. With a ``progress`` callback they are written
        sequentially; it receives each report's name after the write and may raise to abort the run.
        """
        with self._revisions(run_date).write() as (revision, manifest):
            bundle_dir = f"{self._day(run_date)}/{revision}"
            if progress is None:
                write_concurrently(
                    {f"{bundle_dir}/{name}": df for name, df in reports.items()}, fmt
                )
            else:
                for name, report in reports.items():
                    write_dataset(report, f"{bundle_dir}/{name}", fmt)
                    progress(name)
            schemas = {
                name: report.schema.jsonValue() for name, report in reports.items()
            }
            manifest.update(revision=revision, format=fmt, reports=schemas)
        return bundle_dir

    def is_complete(self, run_date: date) -> bool:
        """Return whether a bundle has been committed for ``run_date``."""
        return bool(self._revisions(run_date).current())

    def run_dates(self) -> list[date]:
        """Return the run dates that have a committed bundle, in ascending order."""
        dirs = [
            n
            for n in StoragePath(self.spark, self.root).names()
            if n.startswith(_RUN_DATE_PREFIX)
        ]
        dates = (
            date.fromisoformat(name.removeprefix(_RUN_DATE_PREFIX)) for name in dirs
        )
        return [run_date for run_date in dates if self.is_complete(run_date)]

    def location(self, run_date: date) -> str:
        """Return the directory of the current bundle for ``run_date``."""
        return f"{self._day(run_date)}/{self._manifest(run_date)['revision']}"

    def read(self, run_date: date) -> dict[str, DataFrame]:
        """Read the reports for ``run_date`` with their stored schemas, in their original order."""
        manifest = self._manifest(run_date)
        bundle_dir = f"{self._day(run_date)}/{manifest['revision']}"
        reader = dataset_reader(self.spark, manifest["format"])
        return {
            name: reader.load(
                f"{bundle_dir}/{name}", schema=StructType.fromJson(schema)
            )
            for name, schema in manifest["reports"].items()
        }

    def history(self, report: str) -> DataFrame:
        """Union one report across all run dates, with ``run_date`` as the first column."""
        return union_with_label(
            {day: self.read(day)[report] for day in self.run_dates()}, "run_date"
        )

    def superseded(self, run_date: date) -> list[str]:
        """List the superseded and aborted bundles for ``run_date``, for retention cleanup."""
        finished = self._revisions(run_date).finished()
        current = self._manifest(run_date)["revision"]
        return [f"{self._day(run_date)}/{name}" for name in finished if name != current]

    def _day(self, run_date: date) -> str:
        return f"{self.root}/{_RUN_DATE_PREFIX}{run_date.isoformat()}"

    def _revisions(self, run_date: date) -> RevisionStore:
        return RevisionStore(self.spark, self._day(run_date))

    def _manifest(self, run_date: date) -> Manifest:
        manifest = self._revisions(run_date).current()
        if not manifest:
            raise FileNotFoundError(f"no complete bundle in {self._day(run_date)}")
        return manifest
