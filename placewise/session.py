"""Helpers for creating a Spark session, reading its config and running jobs concurrently."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Performance tuning only; these settings do not affect results.
TUNING_CONFIG = {
    # Let each task write its few year partitions concurrently instead of sorting by year first.
    _MAX_FILE_WRITERS_KEY: "16",
    # Capturing the Python call site of every expression takes a fifth of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Reference count per session: threads share its config, so only the last write unsets the limit.
_UNSORTED_WRITES: Counter[SparkSession] = Counter()
_UNSORTED_WRITES_LOCK = Lock()


def start_session(lasting_catalog: bool = True) -> SparkSession:
    """Get or create a session. ``lasting_catalog`` enables Hive so tables persist across jobs."""
    builder = (
        SparkSession.builder.appName("placewise")
        .config(map=TUNING_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
    )
    return (builder.enableHiveSupport() if lasting_catalog else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so each task keeps one file open per output partition.

    Otherwise Spark buffers, sorts and spills all of a task's rows first. It still does so for the
    remaining rows once a task hits the writer limit. A limit already set on the session is kept.
    """
    with _UNSORTED_WRITES_LOCK:
        owns_config = (
            spark in _UNSORTED_WRITES
            or spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, TUNING_CONFIG[_MAX_FILE_WRITERS_KEY])
            _UNSORTED_WRITES[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _UNSORTED_WRITES_LOCK:
                _UNSORTED_WRITES[spark] -= 1
                if not _UNSORTED_WRITES[spark]:
                    del _UNSORTED_WRITES[spark]
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    If any fail, the first error in that order is raised after all jobs have finished.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]
