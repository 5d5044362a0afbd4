"""Hilbert curve sharding, which lets a filter on any clustering dimension skip most shards."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from kerbline.llm.batches import register_pickle_by_value
from kerbline.llm.columns import unique_column_name, with_result_columns
from kerbline.llm.scratch import Materializer, scratch
from kerbline.session import run_concurrently, create_small_dataframe
from kerbline.workspace import stored

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with ``bits`` bits per coordinate (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it by XORing each bit with the previous output bit.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _with_partition_offset(
    df: DataFrame, partition_id: Column, weight: Column, offset_col: str
) -> tuple[DataFrame, int]:
    """Add ``offset_col``, the cumulative weight of all earlier partitions, and also return the total weight."""
    partition_weights = sorted(df.groupBy(partition_id).agg(F.sum(weight)).collect())
    offsets = list(accumulate((weight for _, weight in partition_weights), initial=0))
    join_key = unique_column_name(df, "part")
    offset_rows = [
        (partition, offset)
        for (partition, _), offset in zip(partition_weights, offsets)
    ]
    offset_lookup = broadcast(
        create_small_dataframe(
            df.sparkSession, offset_rows, f"{join_key} long, {offset_col} long"
        )
    )
    return (
        df.join(offset_lookup, partition_id == col(join_key)).drop(join_key),
        offsets[-1],
    )


def _quantile_bucket(
    df: DataFrame, dimension: str, num_buckets: int, materialise: Materializer
) -> Column:
    """Map ``dimension`` to ``num_buckets`` order-preserving buckets of roughly equal row count. Nulls map to 0."""
    counts = (
        df.groupBy(col(dimension).alias("value")).count().filter("value IS NOT NULL")
    )
    partitioned = materialise(
        counts.repartitionByRange("value").withColumn("part", spark_partition_id())
    )
    partitioned, total = _with_partition_offset(
        partitioned, col("part"), col("count"), "start"
    )
    cumulative_count = col("start") + F.sum("count").over(
        Window.partitionBy("part").orderBy("value")
    )
    bucketed = partitioned.withColumn(
        "level",
        floor((cumulative_count - col("count") / 2) * num_buckets / max(total, 1)),
    )
    boundaries = sorted(
        bucketed.groupBy("level").agg(F.min("value").cast("string")).collect()
    )
    value_type = partitioned.schema["value"].dataType

    def build_binary_search(boundaries: list) -> Column:
        if len(boundaries) == 1:
            return lit(boundaries[0][0])
        mid = len(boundaries) // 2
        in_upper_half = col(dimension) >= lit(boundaries[mid][1]).cast(value_type)
        return when(in_upper_half, build_binary_search(boundaries[mid:])).otherwise(
            build_binary_search(boundaries[:mid])
        )

    return build_binary_search([(0, None), *boundaries])


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    tie_break: Sequence[str],
    num_shards: int,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Each of the ``dimensions`` (numeric, string or temporal columns) is split at its exact quantiles
    into ``2 ** bits`` buckets, with nulls in the lowest. Rows are sorted by the Hilbert index of those
    buckets and then by ``tie_break``, which should be unique per row so that a skewed cell is spread
    across many tasks. The sorted rows are split into contiguous shards whose sizes differ by at most
    one; some are empty if there are fewer rows than ``num_shards``. Duplicate rows get separate slots.
    Existing columns with the output names are overwritten.
    """
    if not 0 < bits * len(dimensions) < 64 or num_shards < 1:
        raise ValueError(
            "there must be a shard, and the dimensions must have 1 to 63 bits in all"
        )
    register_pickle_by_value()
    spark = df.sparkSession
    num_dimensions = len(dimensions)
    index_col, row_id_col, offset_col = (
        unique_column_name(df, name) for name in ("index", "number", "start")
    )

    @arrow_udf("long")
    def hilbert_index_udf(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(-1, num_dimensions), bits)
        )

    with scratch(spark, "levels") as materialise:
        buckets = run_concurrently(
            spark,
            [
                lambda name=name: _quantile_bucket(df, name, 2**bits, materialise)
                for name in dimensions
            ],
        )
        partitioned = df.withColumn(
            index_col, hilbert_index_udf(array(*buckets))
        ).repartitionByRange(index_col, *tie_break)
        numbered = partitioned.sortWithinPartitions(index_col, *tie_break).withColumn(
            row_id_col, monotonically_increasing_id()
        )
        numbered = stored(numbered, "curve")
    numbered, total = _with_partition_offset(
        numbered, shiftright(row_id_col, _ROW_OFFSET_BITS), lit(1), offset_col
    )
    rank_sql = f"({offset_col} + {row_id_col} % {2**_ROW_OFFSET_BITS})"
    shard_sql = f"({rank_sql} * {num_shards} DIV {max(total, 1)})"
    slot = expr(
        f"{rank_sql} - ({shard_sql} * {total} + {num_shards - 1}) DIV {num_shards}"
    )
    results = {
        "curve_index": col(index_col),
        "shard": expr(shard_sql).cast("int"),
        "slot": slot,
    }
    return with_result_columns(numbered, results).drop(
        index_col, row_id_col, offset_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_hilbert_shards` to a new ``output_dir`` as Parquet, partitioned by shard.

    The rows are already in Hilbert order, so no shuffle is needed, and Spark can use the Parquet
    statistics for data skipping.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def compute_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard data-skipping statistics: ``row_count`` and each dimension's ``min_`` and ``max_``."""
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("row_count"), *min_max_aggs)
