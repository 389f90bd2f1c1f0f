"""Linking inputs to the outputs they spend (one hop of the spend graph).

An input names an outpoint ``(prev_txid, prev_index)``. Resolving it is an
equi-join against ``tx_out`` on ``(txid, output_index)``; inputs that match
nothing (coinbase inputs, spends of outputs older than the data) vanish, and
repeated rows on either side multiply. The spent side is never filtered by
height: an input may spend an output of any age.

Coinbase inputs all carry the same marker outpoint, which would send every one
of them to a single shuffle partition. They are split off and joined against
the (at most one distinct) output row stored under the marker, which is
broadcast; copies of that row still multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.sources.ledger import COINBASE_PREV_INDEX, COINBASE_PREV_TXID

SPENT_COLUMNS = ("address", "value", "script_pubkey")


def is_coinbase(prev_txid, prev_index):
    return (prev_txid == F.lit(COINBASE_PREV_TXID)) & (prev_index == F.lit(COINBASE_PREV_INDEX))


def spent_outputs(tx_out: DataFrame, columns=SPENT_COLUMNS) -> DataFrame:
    """Outputs keyed by outpoint under the names inputs use."""
    return tx_out.select(F.col("txid").alias("prev_txid"), F.col("output_index").alias("prev_index"),
                         *columns)


def resolve_inputs(tx_in: DataFrame, tx_out: DataFrame, columns=SPENT_COLUMNS,
                   input_columns=("txid", "prev_txid", "prev_index")) -> DataFrame:
    """One row per (input row, output row) pair on the outpoint.

    Columns: ``input_columns`` followed by the spent output's ``columns``.
    """
    keys = ["prev_txid", "prev_index"]
    ins = tx_in.select(*dict.fromkeys([*input_columns, *keys]))
    outs = spent_outputs(tx_out, columns)
    marker_in = is_coinbase(F.col("prev_txid"), F.col("prev_index"))

    regular = (ins.filter(~marker_in)
               .join(outs.filter(~is_coinbase(F.col("prev_txid"), F.col("prev_index"))), keys, "inner"))

    # Rows stored under the marker outpoint are copies of one row, so this side
    # holds at most one distinct row: collapse the copies to a count and broadcast.
    marker_out = (outs.filter(is_coinbase(F.col("prev_txid"), F.col("prev_index")))
                  .groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_copies")))
    coinbase = (ins.filter(marker_in)
                .join(F.broadcast(marker_out), keys, "inner")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                .drop("_copies", "_copy"))

    ordered = list(dict.fromkeys([*input_columns, *columns]))
    return regular.select(*ordered).unionByName(coinbase.select(*ordered))


def input_features(resolved: DataFrame) -> DataFrame:
    """Per spending txid: resolved pairs, distinct funders, distinct non-null spent addresses."""
    return (resolved.groupBy("txid")
            .agg(F.count(F.lit(1)).alias("resolved_inputs"),
                 F.count_distinct("prev_txid").alias("funding_txs"),
                 F.count_distinct("address").alias("input_addresses")))


def spend_edges(resolved: DataFrame) -> DataFrame:
    """Funding-to-spending edges with the number of pairs and the value moved."""
    return (resolved.groupBy(F.col("prev_txid").alias("funding_txid"), F.col("txid").alias("spending_txid"))
            .agg(F.count(F.lit(1)).alias("inputs"), F.sum("value").cast("bigint").alias("value")))
