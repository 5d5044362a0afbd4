"""Temporary storage for intermediate DataFrames, scoped to a single operator."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import settings_applied
from kerbline.sources import filesystem
from kerbline.workspace import generate_folder_path

Materializer = Callable[[DataFrame], DataFrame]

_SPARK_CONF = {
    # Every step is materialised, so its shuffle files are never needed for recomputation.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows contain full texts or their hashes, so default-sized batches would be very large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a scratch directory in the shared workspace and reads it back.

    The materialised DataFrame has no lineage, survives executor loss and has a known size, and adaptive
    execution can split skewed keys in joins with it. The directory is deleted on exit, so results
    must be persisted with `kerbline.workspace.stored` inside the ``with`` block.
    """
    scratch_dir = generate_folder_path(spark, purpose)
    table_ids = count()

    def materialise(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with settings_applied(spark, _SPARK_CONF):
            yield materialise
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
