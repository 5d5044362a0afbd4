"""Compacts the small files that appends and late-arriving rows create in a partitioned Parquet table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, struct

from kerbline.operators.joins import broadcast_if_small
from kerbline.session import settings_applied
from kerbline.sources import filesystem
from kerbline.workspace import stored

# Table readers ignore paths that start with an underscore.
_STAGING_DIR = "_compaction"
_COMMIT_MARKER = "_settled"
_FILE = "_compaction_file"
_FILE_NO = "_compaction_file_no"
_START = "_compaction_start"
_PARTITION = "_compaction_key"


def _discover_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    subdir = next(
        (entry for entry in filesystem.entries(spark, folder) if "=" in entry.name),
        None,
    )
    return (
        [
            subdir.name.partition("=")[0],
            *_discover_partition_columns(spark, subdir.path),
        ]
        if subdir
        else []
    )


def _read(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet with schema merging. Partition values stay strings to preserve their directory names."""
    with settings_applied(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.parquet(folder, mergeSchema=True)


def _swap_in(copy: DataFrame, table: str, keys: list[str], rows_per_file: int) -> None:
    """Overwrite the partitions present in ``copy``, writing one file per shuffle key."""
    writer = copy.repartition(*keys, _FILE_NO).drop(_FILE_NO).write.partitionBy(*keys)
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    ).parquet(table, mode="overwrite")


def _restore_partitions(spark: SparkSession, table: str, rows_per_file: int) -> None:
    """Restore partitions that lost rows when a previous run failed while overwriting them."""
    for run_dir in filesystem.entries(spark, f"{table}/{_STAGING_DIR}"):
        entry_names = {entry.name for entry in filesystem.entries(spark, run_dir.path)}
        if "_SUCCESS" not in entry_names or _COMMIT_MARKER in entry_names:
            continue
        keys = _discover_partition_columns(spark, run_dir.path)
        staged = _read(spark, run_dir.path)
        partition = struct(*keys).alias(_PARTITION)
        counts = (
            spark.read.schema(staged.schema)
            .parquet(table)
            .groupBy(partition)
            .agg(count("*").alias("present"))
        )
        damaged = (
            staged.groupBy(partition)
            .count()
            .join(counts, _PARTITION, "left")
            .filter("nvl(present, 0) < count")
        )
        to_restore = staged.join(
            damaged.select(_PARTITION), struct(*keys) == col(_PARTITION), "left_semi"
        )
        _swap_in(to_restore, table, keys, rows_per_file)
        filesystem.make_folder(spark, f"{run_dir.path}/{_COMMIT_MARKER}")


def compact(spark: SparkSession, table: str, rows_per_file: int = 1_000_000) -> int:
    """Compact the table at path ``table`` and return the number of partitions rewritten.

    Each partition ends up with the fewest files of at most ``rows_per_file`` rows. Partitions that
    are already compact are skipped, so a second run rewrites nothing. The rest are first copied to
    a hidden staging directory in the table, which is deleted after the overwrite. If a run fails,
    the next one restores missing data from the staged copy and leaves that copy for the operator to
    clean up. No other process may write to the table until a run has succeeded.
    """
    if not filesystem.exists(spark, table):
        raise FileNotFoundError(table)
    _restore_partitions(spark, table, rows_per_file)
    if not (keys := _discover_partition_columns(spark, table)):
        return 0
    df = _read(spark, table).selectExpr(
        "*", f"_metadata.file_path AS {_FILE}", f"_metadata.row_index AS {_FILE_NO}"
    )
    df = df.withColumns({key: col(key).cast("string") for key in keys})

    file_stats = df.groupBy(struct(*keys).alias(_PARTITION), _FILE).count()
    window = Window.partitionBy(_PARTITION)
    min_files = ceil(F.sum("count").over(window) / rows_per_file)
    needs_compaction = (count("*").over(window) > min_files) | (
        F.max("count").over(window) > rows_per_file
    )
    row_offset = F.sum("count").over(window.orderBy(_FILE)) - col("count")
    files_to_compact = file_stats.withColumns(
        {"untidy": needs_compaction, _START: row_offset}
    ).filter("untidy")
    files_to_compact = stored(files_to_compact.select(_FILE, _START), "untidy-files")
    if not (partition_count := files_to_compact.filter(col(_START) == 0).count()):
        return 0

    staging_path = f"{table}/{_STAGING_DIR}/{uuid4().hex}"
    file_no = expr(f"({_START} + {_FILE_NO}) DIV {rows_per_file:d}")
    numbered = df.join(broadcast_if_small(files_to_compact), _FILE).withColumn(
        _FILE_NO, file_no
    )
    numbered.drop(_FILE, _START).write.partitionBy(*keys).parquet(staging_path)
    _swap_in(
        spark.read.schema(numbered.drop(_FILE, _START).schema).parquet(staging_path),
        table,
        keys,
        rows_per_file,
    )
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, staging_path)
    fs.delete(hadoop_path, True)
    return partition_count
