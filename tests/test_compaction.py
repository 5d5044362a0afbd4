"""Tests for small-file compaction of partitioned tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kerbline.ingest import compaction
from tests.support import list_parquet_files, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    """Write a table in three appends (the last adds a column), plus one partition that needs no compaction."""
    for batch_index in range(3):
        df = spark.range(8, numPartitions=1).selectExpr(
            "id", "IF(id < 3, '01', NULL) AS month", "'a/b' AS kind"
        )
        df = df.selectExpr("*", "'new' AS note") if batch_index == 2 else df
        df.write.partitionBy("month", "kind").parquet(str(tmp_path), mode="append")
    spark.range(2, numPartitions=1).write.parquet(str(tmp_path / "month=02" / "kind=c"))
    return tmp_path


def content(spark, table) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.schema("id long, note string, month string, kind string").parquet(
            str(table)
        )
    )


def get_file_row_counts(table) -> list[list[int]]:
    month_dirs = sorted(table.glob("month=*"))
    return [
        sorted(pq.read_metadata(file).num_rows for file in list_parquet_files(path))
        for path in month_dirs
    ]


def test_compacts_only_fragmented_partitions_and_preserves_rows(spark, table):
    original_rows = content(spark, table)
    already_compact_files = list_parquet_files(table / "month=02")
    assert compaction.compact(spark, str(table), 10) == 2
    assert get_file_row_counts(table) == [[9], [2], [5, 10]]
    assert (
        content(spark, table) == original_rows
        and list_parquet_files(table / "month=02") == already_compact_files
    )
    files = list_parquet_files(table)
    assert compaction.compact(spark, str(table), 10) == 0
    assert list_parquet_files(table) == files and len(files) == 4


def test_compaction_recovers_from_failure_during_swap(spark, table, monkeypatch):
    def delete_file_and_fail(*_):
        list_parquet_files(table / "month=01")[0].unlink()
        raise RuntimeError("died")

    original_rows = content(spark, table)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="died"):
        patched.setattr(compaction, "_swap_in", delete_file_and_fail)
        compaction.compact(spark, str(table), 10)
    for _ in range(2):
        compaction.compact(spark, str(table), 10)
        assert content(spark, table) == original_rows and get_file_row_counts(
            table
        ) == [[9], [2], [5, 10]]
