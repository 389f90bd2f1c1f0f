"""Cutting lineage through storage that every executor shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` usable.

    The folder comes from ``spark.checkpoint.dir``. Only a local session, whose driver and
    tasks share one disk, gets a temporary folder when none is set; elsewhere that is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
    elif context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, so that later steps all see the same rows."""
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, as a compressed table of which later steps read only the columns they need."""
    ensure_checkpoints(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
