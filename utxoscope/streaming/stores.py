"""Parquet stores that streaming jobs append to, one partition per micro-batch.

A micro-batch writes its rows under ``batch_id=<id>`` with dynamic partition
overwrite. When a query restarts from its checkpoint and replays the last
uncommitted batch, the replay replaces that batch's partition instead of
appending a second copy, so stores never double count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.sources.paths import folder_names, path_exists

#: Of stored rows: ids and scripts are hex digits, which this halves and Spark's usual choice hardly shortens.
COMPRESSION = "zstd"


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Store a micro-batch's rows under its batch id, replacing an earlier attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*extra_partitions, "batch_id").parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions of ``path`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def stored_partitions(spark: SparkSession, path: str, partition: str) -> set[str]:
    """The values of ``partition`` that a stored table has, by the names of its folders; no rows are read."""
    names = folder_names(spark, path) if path_exists(spark, path) else []
    return {n.removeprefix(f"{partition}=") for n in names if n.startswith(f"{partition}=")}


def read_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored rows without the batch partition column, or None when nothing is stored yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(f"{schema}, batch_id int") if schema else spark.read
    return reader.parquet(path).drop("batch_id")


def store_path(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, name)


def due_rows(spark: SparkSession, state_dir: str, schema: str, blocks: DataFrame) -> tuple[DataFrame, int] | None:
    """Stored rows that waited for a block, have it now and were not counted since; and how often rows were due before.

    None when there are none. A caller counts them and then notes that with :func:`note_counted`.
    """
    waiting = read_store(spark, store_path(state_dir, "waiting"), schema)
    if waiting is None:
        return None
    due, earlier, counted_path = waiting.join(blocks, "block_hash", "left_semi"), 0, store_path(state_dir, "counted")
    if path_exists(spark, counted_path):
        counted = spark.read.schema("txid string, block_hash string, batch_id int").parquet(counted_path)
        earlier = (counted.agg(F.max("batch_id")).first()[0] or 0) + 1
        due = due.join(counted, ["txid", "block_hash"], "left_anti")
    return None if due.isEmpty() else (due, earlier)


def note_counted(due: tuple[DataFrame, int], state_dir: str) -> None:
    """Leave these rows out from now on. If a job stops before this, they are counted anew."""
    write_batch(due[0].select("txid", "block_hash"), store_path(state_dir, "counted"), due[1])
