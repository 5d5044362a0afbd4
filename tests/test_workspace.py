"""Tests for intermediate result storage and concurrent jobs in a shared Spark session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from kerbline.session import run_concurrently
from kerbline.workspace import get_shared_folder, stored


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Create a minimal session stub for `get_shared_folder`, since a real session cannot change its master."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_local_session_reuses_shared_folder():
    session = make_stub_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = stored(spark.range(5), "test")
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(Exception, match="broken"):
        run_concurrently(
            spark,
            [
                spark.range(1).count,
                spark.range(1).selectExpr("raise_error('broken')").collect,
            ],
        )
