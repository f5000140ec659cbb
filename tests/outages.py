"""Fault injection helpers that simulate repeated loss of the worker holding a job's shuffle files."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_INITIAL_PAUSE_SECONDS = 0.2
# Back off exponentially so the job can finish no matter how slow the machine is.
_PAUSE_BACKOFF_FACTOR = 1.2


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly invalidate all completed shuffle output while the context is active."""
    scheduler = spark._jsc.sc().dagScheduler()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def simulate_worker_loss() -> None:
        pause_seconds = _INITIAL_PAUSE_SECONDS
        while not stop_event.wait(pause_seconds):
            scheduler.workerRemoved("worker", host, "an outage made up for the test")
            pause_seconds *= _PAUSE_BACKOFF_FACTOR

    with ThreadPoolExecutor() as pool:
        future = pool.submit(simulate_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def assert_survives_outages(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the job returns the same rows with and without simulated worker loss."""

    def collect_rows() -> Counter:
        return Counter(map(repr, job(spark, data_dir).collect()))

    baseline_rows = collect_rows()
    assert baseline_rows
    with losing_shuffles(spark):
        assert collect_rows() == baseline_rows
