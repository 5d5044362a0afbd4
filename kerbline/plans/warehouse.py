"""Publishes the dimensional model in a catalog namespace."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbline.feeds import FHV, GREEN, TAXI_FEEDS, YELLOW, Feed
from kerbline.operators.services import union_by_name
from kerbline.plans import facts, revenue, staging
from kerbline.session import run_concurrently, smaller_tasks
from kerbline.sources import catalog

TEST_MODE_ROWS = 10

STAGING_MODELS = {
    GREEN: "stg_green_tripdata",
    YELLOW: "stg_yellow_tripdata",
    FHV: "stg_fhv_trips",
}

# Models and their dependencies, by layer. Each layer depends only on earlier layers.
_MODEL_LAYERS = (
    {
        "stg_green_tripdata": (),
        "stg_yellow_tripdata": (),
        "stg_fhv_trips": (),
        "dim_zones": (),
    },
    {
        "fact_trips": ("stg_green_tripdata", "stg_yellow_tripdata", "dim_zones"),
        "fact_fhv_trips": ("stg_fhv_trips", "dim_zones"),
    },
    {"monthly_zone_revenue": ("fact_trips",)},
)
MODELS = {
    model: dependencies
    for layer in _MODEL_LAYERS
    for model, dependencies in layer.items()
}

# Approximate growth of a fact row when its key and labels are added after the shuffle. Each task sorts all
# of its rows before writing, so its shuffle partition size is reduced by the same factor.
_FACT_EXPANSION_FACTORS = {"fact_trips": 2, "fact_fhv_trips": 3}


def _validate_model_names(models: Collection[str]) -> None:
    unknown = sorted(set(models) - set(MODELS))
    if unknown:
        raise ValueError(f"unknown models {unknown}; expected some of {list(MODELS)}")


def with_inputs(model: str) -> set[str]:
    """Return ``model`` and all of its upstream dependencies."""
    _validate_model_names([model])
    return {model}.union(*map(with_inputs, MODELS[model]))


def get_model_and_dependents(model: str) -> set[str]:
    """Return ``model`` and all of its downstream dependents."""
    _validate_model_names([model])
    return {candidate for candidate in MODELS if model in with_inputs(candidate)}


@dataclass(frozen=True)
class Warehouse:
    """Builds the models in the ``target`` namespace from ``green_all``, ``yellow_all`` and ``fhv_all`` in ``source``."""

    spark: SparkSession
    source: str
    target: str

    def build(
        self,
        zone_lookup: DataFrame | None = None,
        models: Collection[str] = tuple(MODELS),
        test_mode: bool = False,
    ) -> None:
        """Create or replace ``models`` in dependency order, leaving other models unchanged.

        Only ``dim_zones`` requires ``zone_lookup``. Test mode limits each staging view to ten rows.
        """
        _validate_model_names(models)
        if "dim_zones" in models and zone_lookup is None:
            raise ValueError("dim_zones cannot be built without the zone lookup")
        catalog.create_namespace(self.spark, self.target)
        limit = TEST_MODE_ROWS if test_mode else None
        build_steps = {
            **{
                model: partial(self._publish_staging, feed, limit)
                for feed, model in STAGING_MODELS.items()
            },
            "dim_zones": partial(self._write_zones, zone_lookup),
            "fact_trips": self._write_taxi_facts,
            "fact_fhv_trips": self._write_for_hire_facts,
            "monthly_zone_revenue": self._write_mart,
        }
        for layer in _MODEL_LAYERS:
            selected_models = [model for model in layer if model in models]
            run_concurrently(
                self.spark,
                [
                    build_steps[model]
                    for model in selected_models
                    if model not in _FACT_EXPANSION_FACTORS
                ],
            )
            # Task size is a session-wide setting, so the fact tables are written sequentially.
            for model, expansion_factor in _FACT_EXPANSION_FACTORS.items():
                if model in selected_models:
                    with smaller_tasks(self.spark, expansion_factor):
                        build_steps[model]()

    def read(self, model: str) -> DataFrame:
        """Read a published model, dropping the partition column from fact tables."""
        return self.spark.table(self._name(model)).drop(catalog.PICKUP_DATE_COLUMN)

    def source_trips(self, feed: Feed) -> DataFrame:
        """Read the landed trips from the feed's source table."""
        return self.spark.table(self._source_table(feed))

    def inventory(self, models: Collection[str] = tuple(MODELS)) -> DataFrame:
        """Return each model's materialization (view or table) and row count."""

        def describe_model(model: str) -> DataFrame:
            is_view = self.spark.catalog.getTable(self._name(model)).tableType == "VIEW"
            return self.read(model).select(
                lit(model).alias("model"),
                lit("view" if is_view else "table").alias("stored_as"),
                count("*").alias("row_count"),
            )

        return union_by_name(map(describe_model, models))

    def staged_trips(self) -> DataFrame:
        """Union the three staging views on their common columns; ``operator_id`` is the vendor or dispatching base."""
        return union_by_name(
            self.read(model).select(
                lit(model).alias("model"),
                col("dispatching_base_num" if feed == FHV else "vendorid")
                .cast("string")
                .alias("operator_id"),
                "pickup_datetime",
                "dropoff_datetime",
                "pickup_locationid",
                "dropoff_locationid",
            )
            for feed, model in STAGING_MODELS.items()
        )

    def _name(self, model: str) -> str:
        return f"{self.target}.{model}"

    def _source_table(self, feed: Feed) -> str:
        return f"{self.source}.{feed.source_table}"

    def _publish_staging(self, feed: Feed, limit: int | None) -> None:
        query = staging.build_staging_sql(self._source_table(feed), feed, limit)
        catalog.replace_view(self.spark, self._name(STAGING_MODELS[feed]), query)

    def _write_zones(self, zone_lookup: DataFrame) -> None:
        catalog.replace_table(
            facts.build_zone_dimension(zone_lookup), self._name("dim_zones")
        )

    def _write_taxi_facts(self) -> None:
        staged = {feed: self.read(STAGING_MODELS[feed]) for feed in TAXI_FEEDS}
        trips = facts.taxi_facts(staged, self.read("dim_zones"), gathered=True)
        catalog.replace_daily_table(trips, self._name("fact_trips"), gathered=True)

    def _write_for_hire_facts(self) -> None:
        trips = facts.for_hire_facts(
            self.read(STAGING_MODELS[FHV]), self.read("dim_zones"), gathered=True
        )
        catalog.replace_daily_table(trips, self._name("fact_fhv_trips"), gathered=True)

    def _write_mart(self) -> None:
        catalog.replace_table(
            revenue.build_revenue_mart(self.read("fact_trips")),
            self._name("monthly_zone_revenue"),
        )
