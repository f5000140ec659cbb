"""Runner for streaming queries that process micro-batches with `foreachBatch`."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> None:
    """Call `process_batch` on each micro-batch, resuming from `checkpoint_dir`.

    By default the query stops after processing all data available at startup. If `every` is set to
    a trigger interval such as "5 minutes", it keeps polling. An unfinished micro-batch is replayed
    on restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        # When running indefinitely, wait in Python so that an interrupt cannot break a JVM call.
        while every and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()
