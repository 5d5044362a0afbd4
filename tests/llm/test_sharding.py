"""Tests for Hilbert curve indexing and shard assignment."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import product

import numpy as np
import pytest

from kerbline.llm.queries import document_shards
from kerbline.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_ranges,
    write_shards,
)
from kerbline.session import settings_applied, create_small_dataframe
from tests.llm.texts import (
    read_sample_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_contiguous_shards(rows: list[dict], n_shards: int) -> None:
    counts = Counter(row["shard"] for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["slot"] for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row["curve_index"] for row in sorted_rows] == sorted(
        row["curve_index"] for row in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_sample_shards_are_balanced_and_independent_of_partitioning(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    rows = result_df.toArrow().to_pylist()
    assert_balanced_contiguous_shards(rows, 16)
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) + 1
        for row in read_sample_rows(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == expected_sizes
    with settings_applied(spark, NO_COALESCE_CONF):
        assert collect_sorted_rows(
            document_shards(spark, sample_dir)
        ) == collect_sorted_rows(result_df)


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id", "pow(2, id % 32) AS x", "format_string('site%02d', id DIV 32) AS y"
    )
    write_shards(
        assign_hilbert_shards(grid, ["x", "y"], ["id"], 16), str(tmp_path / "shards")
    )
    ranges = compute_shard_ranges(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert [row.row_count for row in ranges] == [64] * 16
    assert sum(row.min_x <= 2**11 <= row.max_x for row in ranges) == 4
    assert sum(row.min_y <= "site20" <= row.max_y for row in ranges) == 4


@pytest.mark.parametrize(("copies", "shards"), [(1, 16), (70, 3)])
def test_null_and_duplicate_rows_get_unique_slots(spark, copies, shards):
    day = datetime.date(2020, 1, 1)
    input_rows = [
        (None, None, None, None),
        (1, np.nan, day, None),
        (1, -0.0, None, None),
        (2, -np.inf, day, None),
    ]
    df = create_small_dataframe(
        spark, input_rows * copies, "id long, x double, day date, nothing string"
    )
    df = with_conflicting_columns(df, "shard", "slot")
    with settings_applied(spark, NO_COALESCE_CONF):
        rows = check_and_drop_conflicting_columns(
            assign_hilbert_shards(df, ["x", "day", "nothing"], ["id"], shards)
        )
    assert len(rows) == 4 * copies
    assert_balanced_contiguous_shards(rows, shards)
