"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kerbline.operators.joins import broadcast_if_small
from kerbline.workspace import stored

_BIN_BITS = 16


def with_row_address_id(parquet_df: DataFrame) -> DataFrame:
    """Add a deterministic row id, ``address``, that distinguishes duplicates. Requires a direct Parquet read."""
    row_id = xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return parquet_df.withColumn("address", row_id)


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows and add a sampling ``weight``.

    ``df`` must have a unique ``address``. It is hashed into ``ticket``, and the rows with the lowest
    hashes are selected. A histogram of the hashes gives each bin's quota, so only bins with a positive
    quota are shuffled and no stratum needs a full sort.
    """
    output_cols = [name for name in df.columns if name != "address"]
    # Only very small strata sample from the high bins, so merge those into one overflow bin.
    overflow_bin = 4 * 2**_BIN_BITS // one_in
    hashed_df = df.withColumns(
        {
            "stratum": struct(*strata_cols),
            "ticket": shiftrightunsigned(
                xxhash64(lit(seed), *strata_cols, "address"), 1
            ),
        }
    ).withColumn("bin", least(shiftright("ticket", 63 - _BIN_BITS), lit(overflow_bin)))

    stratum_window = Window.partitionBy("stratum")
    bin_counts = hashed_df.groupBy("stratum", "bin").count()
    bin_counts = bin_counts.withColumns(
        {
            "size": F.sum("count").over(stratum_window),
            "below": F.sum("count").over(stratum_window.orderBy("bin")) - col("count"),
        }
    )
    sample_size = expr(f"(size + {one_in - 1:d}) DIV {one_in:d}")
    quota = sample_size - col("below")
    weight = col("size") / sample_size
    quotas = bin_counts.select(
        "stratum", "bin", quota.alias("quota"), weight.alias("weight")
    )
    quotas = stored(quotas.filter(col("quota") > 0), "sample-quotas")

    rank_in_bin = row_number().over(
        Window.partitionBy("bin", "stratum").orderBy("ticket", *output_cols)
    )
    candidates = hashed_df.join(
        broadcast_if_small(quotas), ["bin", "stratum"]
    ).withColumn("place", rank_in_bin)
    return candidates.filter(col("place") <= col("quota")).select(
        *output_cols, "weight"
    )
