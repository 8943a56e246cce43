"""Session helpers: table loading, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, run outputs and stream
    checkpoints: the one the session names in ``spark.checkpoint.dir``.
    When it is unset, a folder under the session's warehouse directory
    (``spark.sql.warehouse.dir``, the catalog's shared table storage) is
    used and recorded in ``spark.checkpoint.dir`` for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_hoopflow_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder,
    for the outputs and state of one run of job ``name``."""
    return os.path.join(checkpoint_dir(spark), "hoopflow", f"{name}-{uuid.uuid4().hex}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint directory and
    read it back, so later branches reuse the result instead of recomputing
    it, and a lost executor only re-reads the written files."""
    spark = df.sparkSession
    path = run_folder(spark, f"stage-{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
