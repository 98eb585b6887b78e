"""Intermediate data. It is kept under `spark.checkpoint.dir`, where it outlives any executor."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lotwise.storage.folders import create_temp_folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="lotwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    create_temp_folder(spark, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
