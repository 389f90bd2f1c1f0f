"""Merge parsed output batches into a stored output table, keyed by outpoint.

An outpoint never changes once it is on the chain, so merging means appending the outpoints that the
table does not have yet. Files written earlier are never touched, and a batch costs one pass over the
stored keys. A merge that stopped at any moment leaves some of its rows or none; running it again
adds the others. Only one merge at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from utxoscope.sources.ledger import SCHEMAS, canonical_select
from utxoscope.sources.paths import path_exists

KEYS = ["txid", "output_index"]


def would_broadcast(df: DataFrame) -> bool:
    """Whether Spark, by its estimate of the size of ``df``, sends it whole to every task of a join."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def unseen(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose keys are not in ``stored``.

    For a small batch, the stored keys are first cut down to those that occur in ``rows`` by a broadcast
    join, so the stored table is scanned but not shuffled. For a large one that would only compute and
    shuffle ``rows`` a second time.
    """
    met, wanted = stored.select(*keys), rows.select(*keys)
    if would_broadcast(wanted):
        met = met.join(wanted, keys, "left_semi")
    return rows.join(met, keys, "left_anti")


def merge_outputs(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Add the outputs in ``batch`` (tx_out rows in either spelling) that the table at ``table_path`` lacks."""
    rows = canonical_select(batch, "tx_out").dropDuplicates(KEYS)
    if path_exists(spark, table_path):
        rows = unseen(rows, read_outputs(spark, table_path), KEYS)
    rows.write.mode("append").parquet(table_path)


def read_outputs(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table under canonical tx_out columns; empty where a first merge stopped before storing a row."""
    return spark.read.schema(", ".join(f"{n} {t}" for n, t in SCHEMAS["tx_out"])).parquet(table_path)
