"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count through that document, divided by the source's target. Sorting by
finish time interleaves the queues so that every prefix of the result has the target proportions.
The mix is the longest prefix that fits the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from bondrecon.llm.support.frames import stage, temp_column_name
from bondrecon.llm.support.words import word_count
from bondrecon.operators.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    with_global_row_number,
    slice_by_range,
)
from bondrecon.session import get_shuffle_partitions

MAX_EPOCHS = 3
WEIGHT_CYCLE = (5, 2, 1)


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``. Output columns replace ``docs`` columns of the same name."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def allocation(self) -> DataFrame:
        """Return each document's ``size``, its source's ``source_size`` and ``target``, and the
        number of words sampled from it across all epochs (``taken``)."""
        epoch_counts = self.schedule.groupBy("document").count()
        sampled_words = (zeroifnull("count") * col("size")).alias("taken")
        joined_df = self.sized.join(epoch_counts, "document", "left")
        return joined_df.select(
            "document.doc_id", "size", "source_size", "target", sampled_words, "queue.*"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its ``word_offset`` in the mix."""
        # Match the schedule's key type exactly so deduplication and the join share one text shuffle.
        join_key = temp_column_name()
        document_key = _document_key().cast(self.schedule.schema["document"].dataType)
        deduplicated_df = self.docs.withColumn(join_key, document_key).dropDuplicates(
            [join_key]
        )
        offsets_df = self.schedule.select(
            col("document").alias(join_key), "epoch", "word_offset"
        )
        return (
            deduplicated_df.drop("epoch", "word_offset")
            .join(offsets_df, join_key)
            .drop(join_key)
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    ranked_sources = with_global_row_number(
        docs.select("source").distinct(), "n", asc_nulls_last("source")
    )
    weight = array(*map(lit, cycle))[(col("n") - 1) % len(cycle)]
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` words (default: the corpus size) according to each ``source``'s ``weight``.

    Each source is read at most ``max_epochs`` times, and any shortfall is redistributed to the
    others by weight. Documents are never split, so the mix may end just under the budget. The
    result depends only on the input rows and ``seed``, with all ties broken by hash.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and empty texts have size 0 and are never sampled. Rows are deduplicated on ``doc_id``,
    ``source`` and ``text``, even when the id is null.
    """
    queue_key = struct("source").alias("queue")
    size = word_count(col("text")).alias("size")
    doc_sizes = stage(
        docs.select(_document_key().alias("document"), queue_key, size).distinct()
    )
    source_weights = weights.groupBy(queue_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = stage(
        source_sizes.join(source_weights.filter("weight > 0"), "queue", "left")
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    doc_stats = doc_sizes.join(_with_targets(sources, budget, max_epochs), "queue")
    finish_times = stage(
        _compute_finish_times(
            doc_stats.filter("size > 0 AND target > 0"), max_epochs, seed
        )
    )
    sort_cols = ["finish", "draw", "document"]
    cumulative_df = SlicedWindow([], sort_cols).running_sums(
        slice_by_range(finish_times, *sort_cols), end=col("size")
    )
    schedule = cumulative_df.filter(col("end") <= budget).select(
        "document", "epoch", (col("end") - col("size")).alias("word_offset")
    )
    return Mix(docs, doc_stats, stage(schedule))


def _document_key() -> Column:
    return struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("digest")
    )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a shared level, capped at capacity.

    For each k, compute a candidate level assuming that only the k sources with the most capacity
    per unit weight are not exhausted. No candidate exceeds the true level, so take the maximum.
    """
    capacity = max_epochs * col("source_size")
    weighted_sources = sources.filter("weight IS NOT NULL").withColumn(
        "ample", -capacity / col("weight")
    )
    total_capacity = weighted_sources.agg(F.sum(capacity)).first()[0] or 0
    sort_cols = ["ample", "queue"]
    cumulative_df = SlicedWindow([], sort_cols).running_sums(
        slice_by_range(weighted_sources, *sort_cols),
        their_weight=col("weight"),
        their_supply=capacity,
    )
    candidate_levels = (budget - (total_capacity - col("their_supply"))) / col(
        "their_weight"
    )
    level = cumulative_df.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", least(level * zeroifnull("weight"), capacity))


def _compute_finish_times(
    doc_stats: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute each document's virtual finish time per epoch. Running sums are computed in slices,
    so a source can be arbitrarily large."""
    slice_bits = get_shuffle_partitions(doc_stats.sparkSession).bit_length()
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "epoch", "document"), 1)
    shuffled_df = (
        doc_stats.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", sort_hash)
        .withColumn(SLICE_COLUMN, shiftright("draw", 63 - slice_bits))
    )
    window = SlicedWindow(["queue", "epoch"], ["draw", "document"])
    finish_time = (col("epoch") * col("source_size") + col("in_epoch")) / col("target")
    cumulative_df = window.running_sums(shuffled_df, in_epoch=col("size"))
    return cumulative_df.select(
        "document", "epoch", "size", "draw", finish_time.alias("finish")
    )
