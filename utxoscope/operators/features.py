"""The per-transaction feature table every detector reads.

One row per (start_block, txid) placed. It joins three aggregates that are all
hash-partitioned by txid, so the join adds no shuffle of its own:

* placements per period (occurrences),
* resolved-input aggregates (resolved_inputs, funding_txs, input_addresses),
* output aggregates (output_count, output_addresses, value moments, script flags).

Aggregating each side before the join keeps a transaction with ``k`` resolved
inputs and ``n`` outputs at ``k + n`` rows instead of the ``k * n`` rows a join of
raw inputs to raw outputs would build; the detectors' input weighting is
recovered in closed form (see ``utxoscope.functions.stats``).

Missing sides are filled: counts become 0 and flags false, so every placed
transaction stays in the frame and one ``groupBy(start_block)`` yields both the
denominator and every detector count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators.outputs import output_features
from utxoscope.operators.placement import tx_periods
from utxoscope.operators.spends import input_features, resolve_inputs
from utxoscope.sources.ledger import Ledger

COUNT_COLUMNS = ("resolved_inputs", "funding_txs", "input_addresses", "output_count",
                 "valued_outputs", "output_addresses")
FLAG_COLUMNS = ("has_op_return_text", "has_op_return_hex", "has_stealth_script",
                "has_stealth_documented", "has_multisig_script")

# Columns of the stored feature table, in order.
TABLE_COLUMNS = ("start_block", "txid", "occurrences", "resolved_inputs", "funding_txs",
                 "input_addresses", "output_count", "output_addresses", "value_mean",
                 "value_range", "has_op_return_text", "has_op_return_hex", "has_stealth_script")


def attach_features(periods: DataFrame, ledger: Ledger, include_input_rows: bool = False,
                    resolved: DataFrame | None = None) -> DataFrame:
    """Add the per-txid input and output aggregates to any frame keyed by txid.

    ``periods`` normally holds one row per (start_block, txid); extra key columns
    (such as a period length) pass through unchanged. ``resolved`` are the ledger's
    resolved inputs, for callers that have them already.
    """
    if resolved is None:
        resolved = resolve_inputs(ledger.tx_in, ledger.tx_out, columns=("address",))
    inputs = input_features(resolved)
    outputs = output_features(ledger.tx_out)
    feats = periods.join(inputs, "txid", "left").join(outputs, "txid", "left")
    if include_input_rows:
        rows = ledger.tx_in.groupBy("txid").agg(F.count(F.lit(1)).alias("input_rows"))
        feats = feats.join(rows, "txid", "left").withColumn(
            "input_rows", F.coalesce(F.col("input_rows"), F.lit(0)).cast("bigint"))
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNT_COLUMNS}
    fills.update({c: F.coalesce(F.col(c), F.lit(False)) for c in FLAG_COLUMNS})
    return feats.withColumns(fills)


def transaction_features(ledger: Ledger, grid: PeriodGrid, include_input_rows: bool = False,
                         resolved: DataFrame | None = None) -> DataFrame:
    """Feature frame keyed by (start_block, txid); see the module docstring."""
    return attach_features(tx_periods(ledger, grid), ledger, include_input_rows, resolved)


def tx_features_table(features: DataFrame) -> DataFrame:
    """The stored columns of the feature table."""
    return features.select(*TABLE_COLUMNS)


def write_tx_features(features: DataFrame, path: str, bucket_heights: int = 100_800,
                      mode: str = "overwrite") -> None:
    """Store the feature table partitioned by a coarse height bucket.

    ``bucket_heights`` defaults to 100 default-length periods, which keeps the
    number of partition folders small while letting a height-range query prune
    whole buckets. Rows keep their txid hash partitioning (no extra shuffle, and
    no task gets a whole hot period); each task sorts by bucket so it writes one
    file per bucket it touches.
    """
    bucket = (F.floor(F.col("start_block") / F.lit(bucket_heights)) * F.lit(bucket_heights)).cast("bigint")
    (tx_features_table(features)
     .withColumn("height_bucket", bucket)
     .sortWithinPartitions("height_bucket", "start_block")
     .write.mode(mode).partitionBy("height_bucket").parquet(path))
