"""Co-locate identical windows without shuffling each window individually.

A window's minimiser is the smallest hash among its short sub-windows. Identical windows have the
same minimiser, and adjacent windows usually share one, so a run of windows is shuffled to the
minimiser's bucket as a single string: a super-k-mer (Li et al., 2013).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from bondrecon.llm.support.arrays import subtract_index, runs
from bondrecon.llm.support.frames import Columns, map_texts, stage
from bondrecon.llm.support.packets import (
    PacketLayout,
    BucketShuffle,
    choose_bucket_count,
)

# Bucket loads are estimated by sampling windows from all texts at this stride.
_SAMPLE_STEP = 2048

# Caps the broadcast list of hot minimisers at 32 MB.
_MAX_HOT_MINIMISERS = 1 << 22


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns each window to a ``shuffle`` bucket. This affects load balance but never results.

    Windows with a hot minimiser (``crowded``), e.g. a very common phrase, use their own hash as key.
    """

    shuffle: BucketShuffle
    crowded: Broadcast

    def superkmers(
        self,
        starts: np.ndarray,
        minimisers: np.ndarray,
        hashes: np.ndarray,
        *texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket, start position and window count of each super-k-mer.

        Pass ``texts`` to separate windows from different texts if their starts can be consecutive.
        """
        keys, hot_keys = minimisers, self.crowded.value
        if len(hot_keys):
            run_starts, counts = runs(minimisers)
            candidates = hot_keys.take(
                np.searchsorted(hot_keys, minimisers[run_starts]), mode="clip"
            )
            keys = np.where(
                np.repeat(candidates == minimisers[run_starts], counts),
                hashes,
                minimisers,
            )
        run_starts, counts = runs(keys, subtract_index(starts), *texts)
        return self.shuffle.bucket_of(keys[run_starts]), starts[run_starts], counts


def build_partitioner(
    texts: DataFrame,
    compute_minimisers: Callable[[pa.RecordBatch], np.ndarray],
    layout: PacketLayout,
) -> WindowPartitioner:
    """Build a partitioner, sampling minimisers to choose the bucket count and detect hot keys."""
    step = _SAMPLE_STEP

    def sample_minimisers(batch: pa.RecordBatch) -> Columns:
        return {"minimiser": compute_minimisers(batch)[::step].astype(np.int64)}

    counts_df = stage(
        map_texts(texts, sample_minimisers, "minimiser long")
        .groupBy("minimiser")
        .count()
    )
    sample_size = counts_df.agg(F.sum("count")).first()[0] or 0
    num_buckets = choose_bucket_count(sample_size * step)
    hot_keys_df = counts_df.filter(col("count") > max(sample_size / num_buckets / 4, 8))
    if hot_keys_df.count() > _MAX_HOT_MINIMISERS:
        hot_keys_df = hot_keys_df.orderBy(desc("count")).limit(_MAX_HOT_MINIMISERS)
    hot_keys = np.sort(hot_keys_df.toArrow()["minimiser"].to_numpy().astype(np.uint64))
    return WindowPartitioner(
        BucketShuffle(layout, num_buckets),
        texts.sparkSession.sparkContext.broadcast(hot_keys),
    )
