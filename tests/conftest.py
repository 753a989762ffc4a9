from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from placewise.session import TUNING_CONFIG
from tests import feeds

# Tests run many different plans on small inputs, so the optimising JIT compiler only adds overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TUNING_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def sorts_before_writing(spark, monkeypatch):
    """Unset writer tuning and record whether each partitioned write is configured to sort first."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    sort_flags = []

    def spy_on(write_method):
        def wrapper(writer, *args, **kwargs):
            if kwargs.get("partitionBy"):
                sort_flags.append(spark.conf.get(conf_key) == "0")
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("saveAsTable", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    spark.conf.unset(conf_key)
    yield sort_flags
    spark.conf.set(conf_key, TUNING_CONFIG[conf_key])


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return feeds.write_feeds(
        tmp_path_factory.mktemp("odd"), **feeds.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return feeds.write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty feed directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def all_dirs(sample_dir, odd_dir, empty_dir):
    """Return all directories covered by ``data_dir`` as a list."""
    return [sample_dir, odd_dir, empty_dir]
