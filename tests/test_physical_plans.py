"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from kerbline.directory import discover_queries
from kerbline.reports import queries as reports
from tests.support import get_physical_plan

REPORT_AND_QUALITY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if re.search("reports|quality", query.__module__)
}


@pytest.mark.parametrize("name", REPORT_AND_QUALITY_QUERIES)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, awkward_dir, name):
    plan = get_physical_plan(REPORT_AND_QUALITY_QUERIES[name](spark, awkward_dir))
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan)


def test_facts_use_map_side_deduplication_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(reports.monthly_service_share(spark, awkward_dir))
    assert plan.count("row_number(), 1, Partial") == 2
    assert "SortMergeJoin" not in plan
    assert not re.search("passenger_count|fare_amount|md5", plan)


def test_peak_concurrent_trips_scans_each_table_once(spark, awkward_dir):
    peaks = reports.peak_concurrent_trips(spark, awkward_dir)
    peaks.collect()
    final_plan = get_physical_plan(peaks).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 3 and "ReusedExchange" in final_plan
