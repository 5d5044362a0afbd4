"""Train/test split and feature encoding shared by the trip models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    greatest,
    hour,
    least,
    lit,
    log,
    nvl,
    rint,
    weekday,
)

from kerbline.feeds import GREEN
from kerbline.functions.times import trip_duration_seconds

LAST_TRAINING_DAY = 24


def is_training_day() -> Column:
    """Return the training set predicate. The last days of each month are held out for evaluation on unseen trips."""
    return dayofmonth("pickup_datetime") <= LAST_TRAINING_DAY


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add a ``minutes`` column and keep trips of 1 to 180 minutes with a positive distance of at most 100 miles."""
    with_duration = trips.withColumn("minutes", trip_duration_seconds() / 60)
    return with_duration.filter(
        "minutes BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100"
    )


def log_bucket(name: str, steps: int, low: float, high: float) -> Column:
    """Clamp a positive column to [``low``, ``high``] and bucket it on a log scale, with ``steps`` per factor of e."""
    return rint(log(least(greatest(name, lit(low)), lit(high))) * steps).cast("int")


@dataclass(frozen=True)
class FeatureSet:
    """Numeric and categorical features. Each category value seen in training, including null, gets a coefficient.

    Unseen values share one extra index, which has no effect on predictions.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    @classmethod
    def of_trips(
        cls, numeric: Mapping[str, Column], **categorical: Column
    ) -> FeatureSet:
        """Combine the given features with the common service, hour, weekend and location features."""
        common_categorical = {
            "hour": hour("pickup_datetime"),
            "origin": F.col("pulocationid"),
            "destination": F.col("dolocationid"),
        }
        flags = {
            "is_green": F.col("service_type") == GREEN.label,
            "is_weekend": weekday("pickup_datetime") >= 5,
        }
        return cls({**flags, **numeric}, {**common_categorical, **categorical})

    def columns(self) -> list[Column]:
        """Return the numeric features cast to double and the categorical features cast to string."""
        string_cols = [
            nvl(col.cast("string"), lit("none")).alias(name)
            for name, col in self.categories.items()
        ]
        return [
            *[col.cast("double").alias(name) for name, col in self.numbers.items()],
            *string_cols,
        ]

    def names(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def feeding(self, estimator: Estimator) -> Pipeline:
        """Build a pipeline that encodes `columns` into a feature vector and passes it to ``estimator``."""
        indexed_cols, encoded_cols = (
            [f"{name}_{suffix}" for name in self.categories]
            for suffix in ("index", "slots")
        )
        indexer = StringIndexer(
            inputCols=list(self.categories),
            outputCols=indexed_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        )
        encoder = OneHotEncoder(inputCols=indexed_cols, outputCols=encoded_cols)
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *encoded_cols], outputCol="features"
        )
        return Pipeline(stages=[indexer, encoder, assembler, estimator])
