"""Apply the instrument change log (CDC). Edits are ordered by ``edit_id``, not arrival time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct

from bondrecon.functions.dates import timestamp_ntz_literal
from bondrecon.functions.text import normalize_text
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.windows import SlicedWindow, slice_by_range
from bondrecon.storage.scratch import pin_partitions
from bondrecon.storage.table import Table

EDITED_COLUMNS = (
    "sponsor_id",
    "instrument_name",
    "status",
    "security_type",
    "cusip",
    "instrument_deleted",
)
STATE_COLUMNS = ("instrument_id", "last_edit_id", *EDITED_COLUMNS)


def get_initial_states(instruments: DataFrame) -> DataFrame:
    """Add a null ``last_edit_id`` column to the instruments."""
    return instruments.withColumn("last_edit_id", lit(None).cast("long"))


def get_states_after_edits(edits: DataFrame) -> DataFrame:
    """Return the instrument's ``STATE_COLUMNS`` after each edit."""
    return edits.withColumnRenamed("edit_id", "last_edit_id").select(*STATE_COLUMNS)


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per instrument by ``last_edit_id``; unedited states rank oldest."""
    return greatest_per_key(states, STATE_COLUMNS[:1], STATE_COLUMNS[1:])


def get_states_as_of(
    instruments: DataFrame, edits: DataFrame, as_of_ts: datetime
) -> DataFrame:
    """Return the ``STATE_COLUMNS`` of the instruments as of the naive datetime ``as_of_ts``."""
    prior_edits = edits.filter(col("edited_at") <= timestamp_ntz_literal(as_of_ts))
    return newest_states(
        get_states_after_edits(prior_edits).union(
            get_initial_states(instruments).select(*STATE_COLUMNS)
        )
    )


class InstrumentStore:
    """A stored instruments table that tracks the last edit applied to each row."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def start_from(self, instruments: DataFrame) -> None:
        """Overwrite the table with an initial snapshot of the instruments."""
        self.table.replace(get_initial_states(instruments))

    def merge(self, edits: DataFrame) -> None:
        """Apply inserts, updates and soft deletes, ignoring duplicate and stale edits."""
        state_cols = ["last_edit_id", *EDITED_COLUMNS]
        target = self.table.read()
        latest_edits = newest_states(get_states_after_edits(edits))
        upserts = latest_edits.select(
            "instrument_id", struct(*state_cols).alias("edited")
        )
        latest = greatest(struct(*state_cols), "edited")
        # Unlike a full outer join, this lets Spark broadcast a small log to the wide target table.
        inserts = upserts.join(target, "instrument_id", "anti")
        merged = target.join(upserts, "instrument_id", "left").unionByName(
            inserts, allowMissingColumns=True
        )
        self.table.replace(
            merged.withColumns({name: latest[name] for name in state_cols}).drop(
                "edited"
            )
        )


def build_status_periods(instruments: DataFrame, edits: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 periods for each instrument's status and delete flag.

    ``valid_from`` is null for a period already open in the initial snapshot, and ``valid_to`` is
    null for the current period. Edits per instrument are unbounded, so the window partitions are
    split by range to handle skew.
    """
    state = struct(
        normalize_text("status").alias("status_key"), "instrument_deleted"
    ).alias("state")
    edit_states = edits.select(
        "instrument_id", "edit_id", "edited_at", state
    ).distinct()
    initial_states = instruments.select("instrument_id", state)
    states = edit_states.unionByName(initial_states, allowMissingColumns=True)

    window = SlicedWindow(["instrument_id"], ["edit_id"])
    sliced = slice_by_range(states, "instrument_id", "edit_id")
    period_starts = pin_partitions(
        window.with_previous(sliced, "before", col("state")).filter(
            ~col("state").eqNullSafe(col("before"))
        )
    )
    numbered_periods = window.running_sums(period_starts, period_no=lit(1))
    return window.with_next(numbered_periods, "valid_to", col("edited_at")).select(
        "instrument_id",
        col("period_no").cast("int"),
        "state.*",
        col("edited_at").alias("valid_from"),
        "valid_to",
    )
