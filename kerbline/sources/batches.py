"""An append-only Parquet sink for streams in any output mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources import filesystem


@dataclass(frozen=True)
class BatchFolder:
    """A Parquet dataset with ``schema`` at ``path``, with one subdirectory per streaming query and micro-batch."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        filesystem.make_folder(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read the appended rows as a streaming DataFrame."""
        filesystem.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, so replays add no duplicates. For use in ``foreachBatch``."""
        # The query ID comes from the checkpoint, so it is stable across restarts.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_dir = f"{self.path}/{query_id}-{batch_id:010d}"
        if filesystem.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            # The batch is already written, but stateful operators commit their state only when it is evaluated.
            batch.write.save(format="noop", mode="overwrite")
        else:
            batch.write.parquet(batch_dir, mode="overwrite")
