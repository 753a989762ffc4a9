from pathlib import Path

import pytest

from placewise import workspace
from placewise.session import broadcast_limit, run_concurrently


@pytest.mark.parametrize(
    "setting, size", [("10MB", 10 << 20), ("2k", 2048), ("77b", 77), ("-1", -1)]
)
def test_get_broadcast_threshold_parses_size_units(spark, settings, setting, size):
    with settings({"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == size


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    assert run_concurrently(spark, []) == []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first, second = (
        workspace.create_scratch_dir(spark).removeprefix("file:") for _ in range(2)
    )
    shared_dir = Path(workspace.get_shared_dir(spark).removeprefix("file:"))
    assert first != second and Path(first).parent == Path(second).parent == shared_dir


def test_get_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
