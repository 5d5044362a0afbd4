"""Run configuration and shared table sinks for streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.operators.ranking import first_per_group
from kerbline.session import is_local, settings_applied
from kerbline.sources import filesystem
from kerbline.sources.partitions import PartitionedFolder

# Most records arrive within seconds, but some are nearly an hour late.
SHORT_WATERMARK_DELAY = timedelta(seconds=15)
LONG_WATERMARK_DELAY = timedelta(hours=2)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"

# On a mounted filesystem, Spark's default checkpoint file manager spawns several processes per file rename.
_MOUNTED_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one run of a streaming job. Reusing ``checkpoint`` resumes from the previous run.

    With ``catch_up``, the job processes all available data and stops. Otherwise it triggers a
    micro-batch every ``interval``. ``state_partitions`` only takes effect on the first run. Each
    micro-batch commits every state partition, so local sessions default to at most one per core.
    """

    spark: SparkSession
    checkpoint: str
    catch_up: bool = False
    interval: str = "0 seconds"
    name: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        writer: DataStreamWriter,
        output_mode: str,
        default_name: str | None = None,
    ) -> StreamingQuery:
        """Start ``writer`` with this run's checkpoint, trigger and query name."""
        trigger = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": self.interval}
        )
        # A streaming query copies the session configuration when it starts.
        with settings_applied(self.spark, self._settings()):
            return writer.trigger(**trigger).start(
                outputMode=output_mode,
                queryName=self.name or default_name,
                checkpointLocation=self.checkpoint,
            )

    def branch(self, name: str) -> StreamRun:
        """Derive a run with its own checkpoint for one query of a multi-query job."""
        return replace(
            self,
            checkpoint=f"{self.checkpoint}/{name}",
            name=self.name and f"{self.name}_{name}",
        )

    def _settings(self) -> dict[str, str]:
        num_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        if is_local(self.spark):
            num_partitions = min(
                num_partitions, self.spark.sparkContext.defaultParallelism
            )
        settings = {
            _SHUFFLE_PARTITIONS_KEY: str(self.state_partitions or num_partitions)
        }
        if filesystem.qualify_path(self.spark, self.checkpoint).startswith("file:"):
            settings[_FILE_MANAGER_KEY] = self.spark.conf.get(
                _FILE_MANAGER_KEY, _MOUNTED_FILE_MANAGER_CLASS
            )
        return settings


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def with_watermark(
    df: DataFrame, lateness: timedelta, time_col: str = "msg_time"
) -> DataFrame:
    """Set a watermark on ``time_col`` with a delay of ``lateness``."""
    return df.withWatermark(
        time_col, f"{lateness // timedelta(milliseconds=1)} milliseconds"
    )


@contextmanager
def held(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch within the context so that multiple actions do not recompute it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def append_to_files(
    df: DataFrame, path: str, run: StreamRun, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's commit log gives readers exactly-once semantics."""
    return run.start(
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        "append",
    )


def upsert_into(
    df: DataFrame,
    table: PartitionedFolder,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    run: StreamRun,
) -> StreamingQuery:
    """Upsert a stream into ``table``, keeping the row with the highest ``order_cols`` for each key.

    The result is independent of arrival order, so stale rows and replayed batches have no effect.
    """

    def get_latest_records(records: DataFrame) -> DataFrame:
        return first_per_group(records, key_cols, [desc(name) for name in order_cols])

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with held(batch):
            table.merge(batch, get_latest_records)

    return run.start(df.writeStream.foreachBatch(upsert_batch), "update")
