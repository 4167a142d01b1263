"""Checkpoints and temporary tables under ``spark.checkpoint.dir``, which survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from steadyk.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be left unset only in local mode, which falls back to a temporary directory that is
    removed on process exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="steadyk-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one job run."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_temp_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize as Parquet, which is faster than ``checkpoint`` for large, reused DataFrames."""
    return write_table(df, new_output_path(df.sparkSession, name))
