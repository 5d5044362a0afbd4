"""Infers the pickup borough of for-hire trips that report no usable pickup location."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    hour,
    isnotnull,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from kerbline.functions.codes import base_number
from kerbline.learning.features import is_training_day
from kerbline.operators.joins import broadcast_if_small, with_known_zone
from kerbline.workspace import stored

# Pseudo-count added to each feature value, split by the borough priors, so that rare values have little effect.
_SMOOTHING_TRIPS = 10


def _feature_keys() -> list[Column]:
    """Return a hashed join key for each ride feature: dropoff location, dispatching base and pickup hour."""
    features = [
        col("dolocationid"),
        base_number("dispatching_base_num"),
        hour("pickup_datetime"),
    ]
    return [xxhash64(lit(index), value) for index, value in enumerate(features)]


@dataclass(frozen=True)
class BoroughModel:
    """Naive Bayes classifier with borough priors (``shares``) and unnormalized log-likelihoods (``evidence``).

    ``evidence`` has a row per feature value, including every base, so it is joined rather than collected.
    """

    shares: dict[str, float]
    evidence: DataFrame

    @classmethod
    def fit(cls, rides: DataFrame) -> BoroughModel:
        """Fit the model in a single pass over rides that have a ``pickup_borough``."""
        exploded = rides.select(
            "pickup_borough", explode(array(*_feature_keys())).alias("clue")
        )
        counts = stored(
            exploded.groupBy("clue", "pickup_borough").count(), "borough-clues"
        )
        totals = dict(sorted(counts.groupBy("pickup_borough").sum("count").collect()))
        priors = {
            borough: total / sum(totals.values()) for borough, total in totals.items()
        }

        def log_likelihood(borough: str) -> Column:
            borough_count = F.sum(
                when(col("pickup_borough") == borough, col("count")).otherwise(0)
            )
            return log(borough_count / priors[borough] + _SMOOTHING_TRIPS)

        log_likelihoods = array(*map(log_likelihood, priors)).cast("array<double>")
        return cls(
            priors,
            stored(
                counts.groupBy("clue").agg(log_likelihoods.alias("shifts")),
                "borough-evidence",
            ),
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add the most likely borough to ``rides`` as ``predicted_borough``. Unseen feature values are ignored."""
        if not self.shares:
            return rides.withColumn("predicted_borough", lit(None).cast("string"))
        evidence = broadcast_if_small(self.evidence)
        enriched = rides
        join_keys = {
            f"shifts_{index}": key for index, key in enumerate(_feature_keys())
        }
        for name, key in join_keys.items():
            enriched = enriched.withColumn("clue", key).join(
                evidence.toDF("clue", name), "clue", "left"
            )

        def score_borough(index: int, borough: str) -> Column:
            log_likelihood = sum(
                coalesce(col(name)[index], lit(0.0)) for name in join_keys
            )
            log_posterior = math.log(self.shares[borough]) + log_likelihood
            return struct(log_posterior.alias("odds"), lit(borough).alias("borough"))

        best = array_max(
            array(
                *[
                    score_borough(*indexed_borough)
                    for indexed_borough in enumerate(self.shares)
                ]
            )
        )
        return enriched.select(
            *rides.columns, best["borough"].alias("predicted_borough")
        )


def infer_pickup_boroughs(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Predict a borough for the rides without one (``impute``) and for held-out rides with one (``test``)."""
    enriched = with_known_zone(
        rides.filter(isnotnull("pickup_datetime")),
        zones,
        "pulocationid",
        "pickup",
        "left",
    )
    is_training_row = isnotnull("pickup_borough") & is_training_day()
    return (
        BoroughModel.fit(enriched.filter(is_training_row))
        .predict(enriched.filter(~is_training_row))
        .selectExpr(
            "IF(pickup_borough IS NULL, 'impute', 'test') AS row_kind",
            "dispatching_base_num",
            "pickup_datetime",
            "dropoff_datetime",
            "dolocationid",
            "pickup_borough AS actual_borough",
            "predicted_borough",
        )
    )
