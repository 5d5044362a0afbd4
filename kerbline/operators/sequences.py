"""Order-dependent computations over groups that are too large for one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, explode, when


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
) -> DataFrame:
    """Add ``output_col``, the running sum, maximum or minimum of ``value_col`` per group, ordered by ``order_col``.

    ``order_col`` must be non-null and unique within a group, and ``bucket`` must split it into
    ordered ranges. Each bucket is processed independently, starting from a seed row that holds
    the aggregate of all preceding buckets.
    """
    bucket_aggregates = df.groupBy(*keys, bucket.alias("_stretch")).agg(
        agg_func(value_col).alias(value_col)
    )
    bucketed = df.withColumn("_stretch", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = bucket_aggregates.withColumn(
        value_col, agg_func(value_col).over(preceding_window)
    )
    running_window = (
        Window.partitionBy("_stretch", *keys)
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    accumulated = bucketed.unionByName(seed_rows, allowMissingColumns=True).withColumn(
        output_col, agg_func(value_col).over(running_window)
    )
    return accumulated.filter(col(order_col).isNotNull()).drop("_stretch")


def replicate_to_buckets(
    df: DataFrame, bucket_col: str, first_bucket: Column, last_bucket: Column
) -> DataFrame:
    """Assign each row to ``first_bucket`` and replicate it to the adjacent ``last_bucket`` if they differ.

    This lets a window partitioned by bucket include rows just across the bucket boundaries.
    """
    return df.withColumn(
        bucket_col,
        explode(
            when(first_bucket == last_bucket, array(first_bucket)).otherwise(
                array(first_bucket, last_bucket)
            )
        ),
    )


def merge_spans(
    intervals: DataFrame,
    keys: Sequence[str],
    should_merge: Callable[[Column, Column], Column] = operator.lt,
) -> DataFrame:
    """Merge each group's ``start``/``end`` intervals into contiguous ranges, summing ``weight`` (gaps and islands).

    ``should_merge(start, previous_max_end)`` decides whether an interval extends the current range; by
    default they must overlap. Each group is processed by one task, so ``keys`` must bound its size.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", when(should_merge(col("start"), previous_max_end), 0).otherwise(1)
    )
    numbered = flagged.withColumn("_run", F.sum("_opens").over(window))
    merged = numbered.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("weight").alias("weight"),
    )
    return merged.drop("_run")
