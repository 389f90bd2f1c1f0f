"""Inputs and outputs stored by outpoint, so that linking them moves no rows.

Every study links each input to the output it spends, which shuffles the two largest tables. Stored in
buckets of the outpoint, both already lie where the join needs them: whoever runs more than one study on
a ledger pays for that shuffle once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from utxoscope.sources.ledger import Ledger

#: Columns that name an outpoint in each table.
OUTPOINTS = {"tx_in": ("prev_txid", "prev_index"), "tx_out": ("txid", "output_index")}


def store_by_outpoint(ledger: Ledger, name: str, buckets: int) -> None:
    """Write the tables ``<name>_tx_in`` and ``<name>_tx_out``, replacing them if they exist.

    ``buckets`` is best chosen so that a bucket of the outputs takes a few hundred megabytes. Coinbase
    inputs all name the same outpoint and so share a bucket.
    """
    for table, keys in OUTPOINTS.items():
        rows = getattr(ledger, table)
        # One task for each bucket, so that each is one sorted file.
        (rows.repartition(buckets, *[F.col(k) for k in keys])
         .write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(f"{name}_{table}"))


def with_stored_outpoints(spark: SparkSession, ledger: Ledger, name: str) -> Ledger:
    """``ledger`` with the inputs and outputs that :func:`store_by_outpoint` has stored under ``name``."""
    return replace(ledger, **{table: spark.table(f"{name}_{table}") for table in OUTPOINTS})
