"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import is_local
from kerbline.sources import catalog, filesystem


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory.

    Results are read from these paths lazily, so the library never deletes them. All paths of an
    application share a parent directory, which can be cleaned up once the application has ended.
    """
    app_dir = f"{get_shared_folder(spark)}/kerbline-{spark.sparkContext.applicationId}"
    return filesystem.qualify_path(spark, f"{app_dir}/{purpose}-{uuid4().hex}")


def create_unique_namespace(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named catalog namespace located in the shared directory."""
    namespace = f"{purpose}_{uuid4().hex}"
    catalog.create_namespace(spark, namespace, generate_folder_path(spark, purpose))
    return namespace


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    The result has truncated lineage, survives executor loss and has a known size.
    """
    spark = rows.sparkSession
    path = generate_folder_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
