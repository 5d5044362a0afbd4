"""Linear models for taxi trip duration and the probability of a generous tip.

All features have low cardinality, so training trips are pre-aggregated by feature combination. MLlib
then iterates over these weighted rows, whose count levels off as the number of trips grows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    log,
    rint,
)

from kerbline.functions.numbers import to_cents, finite_or_null
from kerbline.learning.features import (
    FeatureSet,
    is_training_day,
    log_bucket,
    filter_plausible_trips,
)
from kerbline.workspace import stored

GENEROUS_TIP_PERCENT = 18

# Fallback predictions used when there is no training data.
_DEFAULT_MINUTES = 12.0
_DEFAULT_PROBABILITY = 0.5


def _ridge_params(grouped_trips: DataFrame, strength: float) -> dict | None:
    """Return params for an L2 penalty that stabilises rare zones and shrinks with trip count, or None if empty."""
    trip_count = grouped_trips.agg(F.sum("count")).first()[0]
    return (
        {
            "weightCol": "count",
            "regParam": strength / trip_count,
            "standardization": False,
        }
        if trip_count
        else None
    )


def _round_prediction(prediction: Column) -> Column:
    """Round to six decimals, since further digits vary between runs with MLlib's summation order."""
    return rint(prediction * 1e6) / 1e6


def _duration_features() -> FeatureSet:
    distance_bucket = log_bucket("trip_distance", 8, 0.1, 100)
    return FeatureSet.of_trips(
        {"log_miles": distance_bucket / 8}, distance_band=distance_bucket
    )


def fit_duration_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a regression to the log ``minutes`` of plausible trips, so hour and zone effects are multiplicative."""
    features = _duration_features()
    grouped_trips = trips.select("minutes", *features.columns()).groupBy(
        *features.names()
    )
    grouped_trips = stored(
        grouped_trips.agg(
            count("*").alias("count"), avg(log("minutes")).alias("label")
        ),
        "duration-cells",
    )
    ridge_params = _ridge_params(grouped_trips, strength=2.0)
    return ridge_params and features.feeding(LinearRegression(**ridge_params)).fit(
        grouped_trips
    )


def with_predicted_minutes(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``predicted_minutes`` column, clamped between 1 and 180."""
    if model is None:
        return trips.withColumn("predicted_minutes", lit(_DEFAULT_MINUTES))
    scored = model.transform(trips.select("*", *_duration_features().columns()))
    minutes = expr("least(greatest(exp(prediction), 1), 180)")
    return scored.select(
        *trips.columns, _round_prediction(minutes).alias("predicted_minutes")
    )


def predict_holdout_durations(trips: DataFrame) -> DataFrame:
    """Train on the first days of each month and predict durations for the remaining plausible trips."""
    plausible_trips = filter_plausible_trips(trips)
    columns = [
        "service_type",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
    ]
    holdout = plausible_trips.filter(~is_training_day()).select(
        *columns, col("minutes").alias("actual_minutes")
    )
    return with_predicted_minutes(
        holdout, fit_duration_model(plausible_trips.filter(is_training_day()))
    )


def _tip_features() -> FeatureSet:
    fare_bucket = log_bucket("fare_amount", 3, 1, 500)
    passenger_count = col("passenger_count").try_cast("int")
    return FeatureSet.of_trips(
        {"log_fare": fare_bucket / 3}, fare_band=fare_bucket, party=passenger_count
    )


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card-paid trips, for which tips are recorded, and add the ``generous`` label."""
    has_known_tip = (
        (col("payment_type") == 1)
        & (finite_or_null("fare_amount") > 0)
        & (finite_or_null("tip_amount") >= 0)
    )
    is_generous_exact = 100 * to_cents("tip_amount") >= GENEROUS_TIP_PERCENT * to_cents(
        "fare_amount"
    )
    is_generous_fallback = col("tip_amount") >= GENEROUS_TIP_PERCENT / 100 * col(
        "fare_amount"
    )
    card_trips = trips.filter(has_known_tip & isnotnull("pickup_datetime"))
    return card_trips.withColumn(
        "generous", coalesce(is_generous_exact, is_generous_fallback)
    )


def fit_tip_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a generous-tip classifier to the output of `label_card_trips`, using features known before tipping."""
    features = _tip_features()
    labelled = trips.select(
        col("generous").cast("double").alias("label"), *features.columns()
    )
    grouped_trips = stored(labelled.groupBy(*labelled.columns).count(), "tip-cells")
    ridge_params = _ridge_params(grouped_trips, strength=3.0)
    return ridge_params and features.feeding(
        LogisticRegression(family="binomial", tol=1e-3, **ridge_params)
    ).fit(grouped_trips)


def with_tip_probability(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a column with the predicted ``probability`` of a generous tip."""
    if model is None:
        return trips.withColumn("probability", lit(_DEFAULT_PROBABILITY))
    scored = model.transform(trips.select("*", *_tip_features().columns()))
    return scored.select(
        *trips.columns,
        _round_prediction(vector_to_array("probability")[1]).alias("probability"),
    )


def predict_holdout_tips(trips: DataFrame) -> DataFrame:
    """Train on the first days of each month and score the remaining card-paid trips."""
    card_trips = label_card_trips(trips)
    scored = with_tip_probability(
        card_trips.filter(~is_training_day()),
        fit_tip_model(card_trips.filter(is_training_day())),
    )
    return scored.select(
        "service_type",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "generous",
        "probability",
    )
