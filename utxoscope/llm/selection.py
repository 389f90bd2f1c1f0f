"""Cutting a table of documents down to the rows that an operator keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def only_rows(docs: DataFrame, kept: DataFrame, text_hash: Column) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_hash`` are in ``kept`` (these two columns).

    Different texts under one ``doc_id``, or without one, are rows of their own; repeats of the same
    text under the same ``doc_id`` give one row. ``text_hash`` is never null.
    """
    wanted = kept.toDF("wanted_id", "wanted_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_hash.alias("own_hash"))
    found = rows.join(wanted, F.col("own_id").eqNullSafe(F.col("wanted_id")) & (F.col("own_hash") == F.col("wanted_hash")), "left_semi")
    order = Window.partitionBy("own_id", "own_hash").orderBy("own_hash")
    return found.withColumn("copy", F.row_number().over(order)).where("copy = 1").select("row.*")
