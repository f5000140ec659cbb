"""Process a backlog in checkpointed batches, so an interruption loses at most one batch of work."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from skytally.operators.snapshots import (
    Snapshot,
    batch_snapshots_by_date,
    in_snapshot_hours,
    in_snapshots,
    with_snapshot_columns,
)
from skytally.schemas import SNAPSHOT_COLUMNS
from skytally.sources.folders import glob_paths, make_folder


def merge_backlog(
    df: DataFrame,
    merge: Callable[[DataFrame], object],
    checkpoint_dir: str,
    batches: int = 1,
    instant: str | None = None,
    identity: Sequence[str] = (),
) -> None:
    """Call `merge` on the unprocessed hours of `df`, in at most `batches` date ranges.

    A row's hour comes from the `instant` timestamp column if given, otherwise from its snapshot.
    After each batch, a fingerprint of each merged hour is recorded in `checkpoint_dir`, computed
    from the `identity` columns (all columns by default). An hour that receives a late-arriving row
    is reprocessed in full, so `merge` must be idempotent.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    spark = df.sparkSession
    fingerprint = F.sum(xxhash64(*(identity or df.columns)).cast("decimal(20, 0)"))
    fingerprints_df = (
        (with_snapshot_columns(df, instant) if instant else df)
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(fingerprint)
    )
    fingerprints = {
        Snapshot(date, hour): value for date, hour, value in fingerprints_df.collect()
    }
    markers = {
        snapshot: f"{snapshot.name}_{value}" for snapshot, value in fingerprints.items()
    }
    existing_markers = set(glob_paths(spark, checkpoint_dir, "*"))
    pending = [
        snapshot
        for snapshot, marker in markers.items()
        if marker not in existing_markers
    ]
    n_dates = len({snapshot.date for snapshot in pending})
    for batch in batch_snapshots_by_date(pending, max(math.ceil(n_dates / batches), 1)):
        merge(
            df.filter(
                in_snapshot_hours(instant, batch) if instant else in_snapshots(batch)
            )
        )
        for snapshot in batch:
            make_folder(spark, f"{checkpoint_dir}/{markers[snapshot]}")
