"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="placewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a local, HDFS or object-store location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def list_subdirs(spark: SparkSession, base_dir: str, depth: int = 1) -> list[str]:
    """List the directories exactly ``depth`` levels below ``base_dir``, in sorted order."""
    if depth == 0:
        return [base_dir]
    file_system, path = hadoop_path(spark, base_dir)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    names = sorted(
        entry.getPath().getName() for entry in entries if entry.isDirectory()
    )
    return [
        leaf
        for name in names
        for leaf in list_subdirs(spark, f"{base_dir}/{name}", depth - 1)
    ]


def _new_unique_path(spark: SparkSession):
    return hadoop_path(spark, f"{get_shared_dir(spark)}/placewise-{uuid.uuid4().hex}")


def new_persistent_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for results that persist after the job."""
    return _new_unique_path(spark)[1].toString()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory in the shared directory. It is deleted on application exit."""
    file_system, path = _new_unique_path(spark)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputing them on each read."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, **options: str | int) -> DataFrame:
    """Like :func:`materialize`, but write Parquet files that are kept until application exit.

    Parquet allows column pruning and gives the planner accurate size statistics. A checkpoint
    inherits its plan's size estimate instead, which each subsequent join multiplies.
    ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet and delete the files on exit so streams do not accumulate them."""
    file_system, path = _new_unique_path(spark)
    try:
        rows.write.parquet(path.toString())
        yield spark.read.schema(rows.schema).parquet(path.toString())
    finally:
        file_system.delete(path, True)
