"""Streaming job that incrementally maintains the worklist of bonds with a missing CUSIP."""

from pyspark.sql import DataFrame, SparkSession

from bondrecon.jobs.instrument_log import (
    STATE_COLUMNS,
    get_states_after_edits,
    newest_states,
    get_initial_states,
)
from bondrecon.plans.book.active import missing_cusip
from bondrecon.plans.book.rules import DEFAULT_RULES, BookRules
from bondrecon.storage.table import BucketedTable
from bondrecon.streaming.job import StreamJob, Streams


class MissingCusipWorklist(StreamJob):
    """Initializes from an ``instruments`` snapshot, then adds and removes bonds as edits arrive.

    A second table stores the latest edit of every edited instrument, on the worklist or not, so a
    late-arriving older edit never overwrites a newer one. Both tables are bucketed by instrument.
    """

    inputs = ("instrument_edits",)
    arrival_column = "edited_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        instruments: DataFrame,
        rules: BookRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.instruments = instruments
        self.rules = rules
        self.worklist = BucketedTable(spark, f"{folder}/worklist", ["instrument_id"])
        self.last_edits = BucketedTable(
            spark, f"{folder}/last_edits", ["instrument_id"]
        )

    def prepare(self, streams: Streams) -> DataFrame:
        if not self.worklist.exists():
            initial_states_df = get_initial_states(
                missing_cusip(self.instruments, self.rules)
            )
            self.worklist.replace(initial_states_df.select(*STATE_COLUMNS))
        return get_states_after_edits(streams["instrument_edits"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.last_edits.merge(batch_df, newest_states, batch_id)
        states_df = self.last_edits.rows_near(batch_df).join(
            batch_df, "instrument_id", "semi"
        )
        self.worklist.merge(states_df, self._listed, batch_id)

    def read(self) -> DataFrame:
        return self.worklist.read().select(
            "instrument_id", "sponsor_id", "instrument_name", "status", "last_edit_id"
        )

    def _listed(self, states_df: DataFrame) -> DataFrame:
        return missing_cusip(newest_states(states_df), self.rules)
