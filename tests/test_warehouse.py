"""Tests for building, rebuilding and refreshing the dimensional model."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from kerbline.feeds import FHV, GREEN, TAXI_FEEDS, YELLOW
from kerbline.plans.facts import for_hire_facts, taxi_facts
from kerbline.plans.revenue import IncrementalMart, build_revenue_mart_from_landed
from kerbline.plans.staging import stage
from kerbline.plans.warehouse import (
    STAGING_MODELS,
    Warehouse,
    get_model_and_dependents,
    with_inputs,
)
from kerbline.quality.staleness import reconcile_models
from kerbline.reports.revenue import route_matrix
from kerbline.session import settings_applied
from kerbline.sources import catalog
from kerbline.sources.tables import LandedTables
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    make_trips_df,
    make_zones_df,
)


@pytest.fixture
def warehouse(spark, awkward_dir, namespace):
    LandedTables(spark, awkward_dir).expose(namespace)
    return Warehouse(spark, source=namespace, target=f"{namespace}_models")


def test_facts_shuffle_by_date_before_enrichment_with_smaller_partitions(
    spark, warehouse, monkeypatch
):
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    inserts = []

    def record_insert(writer, table):
        inserts.append(
            (get_physical_plan(writer._df), spark.conf.get(partition_size_key))
        )

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_insert)
    with settings_applied(spark, {partition_size_key: "6m"}):
        warehouse.build(make_zones_df(spark))
        assert spark.conf.get(partition_size_key) == "6m"
    assert sorted(int(size) / 2**20 for _, size in inserts) == [2, 3]
    for plan, _ in inserts:
        (shuffle_input,) = re.findall(
            r"Input .*(?=\nArguments: hashpartitioning\(pickup_date)", plan
        )
        assert not re.search("tripid|_borough|_zone|_description", shuffle_input)
        assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_repartitioning_by_date_preserves_fact_rows(spark, request, folder):
    tables = LandedTables(spark, request.getfixturevalue(folder))
    staged_taxi_dfs = {feed: stage(tables.trips(feed), feed) for feed in TAXI_FEEDS}
    for build_facts, staged in [
        (taxi_facts, staged_taxi_dfs),
        (for_hire_facts, stage(tables.trips(FHV), FHV)),
    ]:
        assert_same_rows(
            build_facts(staged, tables.zones(), gathered=True),
            build_facts(staged, tables.zones()).toArrow(),
        )


def test_test_mode_builds_all_models_from_ten_staged_rows(spark, warehouse):
    warehouse.build(make_zones_df(spark), test_mode=True)
    counts = {
        model: count for model, _, count in collect_sorted_rows(warehouse.inventory())
    }
    assert [counts[model] for model in STAGING_MODELS.values()] == [10, 10, 10]
    staged_df = warehouse.read("stg_green_tripdata").union(
        warehouse.read("stg_yellow_tripdata")
    )
    assert (
        warehouse.read("fact_trips").join(staged_df, "tripid", "left_semi").count()
        == counts["fact_trips"]
        > 0
    )
    assert (
        warehouse.read("monthly_zone_revenue")
        .agg(F.sum("total_monthly_trips"))
        .first()[0]
        == counts["fact_trips"]
    )


def test_reconciliation_detects_stale_layer(spark, namespace):
    def append_trips(feed, *pickups):
        base_trip = {
            "vendorid": 1,
            "pulocationid": 1,
            "dolocationid": 1,
            "total_amount": 5.0,
        }
        trips_df = make_trips_df(
            spark, feed, [{**base_trip, "pickup": pickup} for pickup in pickups]
        )
        catalog.append_to_table(trips_df, f"{namespace}.{feed.source_table}")

    def get_stale_months():
        stale_df = reconcile_models(warehouse).filter("NOT in_step")
        return collect_sorted_rows(
            stale_df.select("pickup_month", "source_trips", "fact_trips", "mart_trips")
        )

    append_trips(GREEN, datetime(2019, 1, 1), datetime(2019, 2, 1))
    append_trips(YELLOW, None)
    warehouse = Warehouse(spark, source=namespace, target=namespace)
    warehouse.build(make_zones_df(spark), with_inputs("monthly_zone_revenue"))
    append_trips(GREEN, datetime(2019, 2, 2))
    assert get_stale_months() == [(date(2019, 2, 1), 2, 1, 1)]
    warehouse.build(models=["fact_trips"])
    assert get_stale_months() == [(date(2019, 2, 1), 2, 2, 1)]
    warehouse.build(models=["monthly_zone_revenue"])
    assert get_stale_months() == []


@pytest.mark.parametrize(
    "replace", [catalog.replace_table, catalog.replace_daily_table]
)
def test_failed_rebuild_preserves_existing_table(spark, namespace, replace):
    rides_df = make_trips_df(
        spark, FHV, [{"pickup": datetime(2019, 1, day)} for day in (1, 2, 3)]
    )
    replace(rides_df, f"{namespace}.rides")
    failing_df = spark.range(1).selectExpr(
        "timestamp_seconds(1 / id) AS pickup_datetime", "id"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace(failing_df, f"{namespace}.rides")
    assert collect_sorted_rows(
        spark.table(f"{namespace}.rides").select(*rides_df.columns)
    ) == collect_sorted_rows(rides_df)
    assert [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ] == ["rides"]


def test_refresh_with_outlier_dates_does_not_scan_intervening_months(spark, tmp_path):
    def refresh_and_get_years(source_month, *years):
        base_trip = {
            "vendorid": 1,
            "pulocationid": 1,
            "dolocationid": 1,
            "source_month": source_month,
        }
        trips_df = make_trips_df(
            spark,
            GREEN,
            [{**base_trip, "pickup": datetime(year, 1, 1)} for year in years],
        )
        mart.refresh({GREEN: trips_df}, make_zones_df(spark))
        return [
            year
            for (year,) in collect_sorted_rows(
                mart.read().select(F.year("revenue_month"))
            )
        ]

    mart = IncrementalMart(spark, str(tmp_path))
    refresh_and_get_years("2019-01", 2019)
    # Deliberately corrupt the row data, leaving only the Parquet footer statistics readable.
    (existing_file,) = list_parquet_files(tmp_path / "green")
    existing_file.write_bytes(
        b"PAR1" + b"\xff" * 400 + existing_file.read_bytes()[404:]
    )
    existing_file.with_name(f".{existing_file.name}.crc").unlink()
    assert refresh_and_get_years("2020-01", 2002, 2020, 2044) == [
        2002,
        2019,
        2020,
        2044,
    ]
    assert refresh_and_get_years("2020-01", 2020) == [2019, 2020]


def test_model_selection(warehouse):
    assert get_model_and_dependents("dim_zones") == {
        "dim_zones",
        "fact_trips",
        "fact_fhv_trips",
        "monthly_zone_revenue",
    }
    assert with_inputs("fact_fhv_trips") == {
        "fact_fhv_trips",
        "stg_fhv_trips",
        "dim_zones",
    }
    with pytest.raises(ValueError, match="unknown models"):
        warehouse.build(models=["fact_trams"])
    with pytest.raises(ValueError, match="zone lookup"):
        warehouse.build()


def test_refresh_overwrites_only_affected_months_and_drops_empty_partitions(
    spark, tmp_path
):
    def make_trip(pickup, source_month, destination=1):
        route = {"pulocationid": 1, "dolocationid": destination}
        return {"vendorid": 1, "pickup": pickup, "source_month": source_month, **route}

    initial_trips = [
        make_trip(datetime(2019, month, 5), "2019-03") for month in (1, 2, 3)
    ] + [make_trip(None, "2019-03")]
    superseding_trips = [
        make_trip(pickup, "2019-04", destination=-1)
        for pickup in (datetime(2019, 1, 5), None)
    ]
    late_trips = [
        *superseding_trips,
        make_trip(datetime(2019, 3, 31, 23, 59, 59), "2019-04"),
    ]

    def make_landed_dfs(trips):
        return {
            GREEN: make_trips_df(spark, GREEN, trips),
            YELLOW: make_trips_df(spark, YELLOW, []),
        }

    mart = IncrementalMart(spark, str(tmp_path))
    zones_df = make_zones_df(spark)
    mart.refresh(make_landed_dfs(initial_trips), zones_df)
    february_files = list_parquet_files(tmp_path / "mart" / "pickup_month=2019-02-01")
    for _ in range(2):
        affected_months = mart.refresh(make_landed_dfs(late_trips), zones_df)
        assert set(affected_months) == {date(2019, 1, 1), date(2019, 3, 1), None}
        assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
            build_revenue_mart_from_landed(
                make_landed_dfs(initial_trips + late_trips), zones_df
            )
        )
    assert collect_sorted_rows(
        mart.read().select(F.month("revenue_month"), "total_monthly_trips")
    ) == [(2, 1), (3, 2)]
    assert (
        list_parquet_files(tmp_path / "mart" / "pickup_month=2019-02-01")
        == february_files
    )
