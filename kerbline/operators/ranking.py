"""Top-N rows per group and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies limits of up to 1000 both before and after the shuffle, so skewed groups are
    pruned map-side. List the highest-cardinality key first to speed up sort comparisons.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    repeats: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and each named quantile q (the value at position ceil(q * count)) per group.

    Rows are pre-aggregated into a histogram, so a group's cost depends on its distinct values rather
    than its row count. This suits discrete values, such as cents or seconds. Nulls are ignored.
    If the input is already aggregated, ``repeats`` names the column holding each row's frequency.
    """
    frequency = F.sum(repeats) if repeats else count("*")
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("count"))
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias("value_count"),
        *[
            F.min(
                when(
                    col("reached") * q.denominator >= col("total") * q.numerator,
                    col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ],
    )


def share_of_group_total(value: str | Column, *keys: str) -> Column:
    """Return ``value`` as a fraction of its sum over ``keys``. Intended for aggregated data with small groups."""
    value_expr = col(value) if isinstance(value, str) else value
    return value_expr / F.sum(value_expr).over(Window.partitionBy(*keys))
