"""Caller-supplied detectors and period metrics, normalised like the built-in ones.

``custom_detector`` accepts a boolean Column over the feature frame (any of its
columns: counts, value moments, script flags), a DataFrame with a ``txid``
column, or a SQL query string returning ``txid`` over the registered ledger
views. ``custom_period_metric`` accepts any aggregate Column over rows keyed by
txid and reports it per period beside the transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import DEFAULT_PERIOD_LENGTH, PeriodGrid
from utxoscope.operators.features import transaction_features
from utxoscope.operators.placement import grid_for, tx_periods
from utxoscope.operators.series import normalize, period_counts
from utxoscope.sources.ledger import Ledger


def _txid_flags(frame: DataFrame, txids: DataFrame) -> DataFrame:
    hits = txids.select("txid").distinct().withColumn("_hit", F.lit(True))
    return frame.join(hits, "txid", "left").withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))


def custom_detector(ledger: Ledger, name: str, matches: Column | DataFrame | str,
                    period_length: int = DEFAULT_PERIOD_LENGTH, grid: PeriodGrid | None = None) -> DataFrame:
    """The standard series, tagged ``detector = name``, for any transaction predicate or txid set."""
    grid = grid or grid_for(ledger, period_length)
    if isinstance(matches, Column):
        feats = transaction_features(ledger, grid)
        counts = period_counts(feats, {"heuristic_count": matches})
    else:
        if isinstance(matches, str):
            with ledger.views() as session:
                matches = session.sql(matches)
        if "txid" not in matches.columns:
            raise ValueError("a txid query must return a column named txid")
        flags = _txid_flags(tx_periods(ledger, grid), matches)
        counts = period_counts(flags, {"heuristic_count": F.col("_hit")})
    return normalize(counts, grid).select(F.lit(name).alias("detector"), "*")


def custom_period_metric(ledger: Ledger, name: str, rows: DataFrame, aggregate: Column,
                         period_length: int = DEFAULT_PERIOD_LENGTH, grid: PeriodGrid | None = None) -> DataFrame:
    """Any per-period aggregate over txid-keyed rows, normalised like a detector count.

    ``aggregate`` (a sum, maximum, mean, distinct count or any other) runs once per period over
    the rows of its distinct placed transactions; a transaction counts once per period.
    The result has the series columns with ``metric`` in place of the count:
    metric, metric_per_block and normalized_ratio = metric_per_block / avg_tx_per_block.
    """
    grid = grid or grid_for(ledger, period_length)
    placed = tx_periods(ledger, grid).select("start_block", "txid")
    totals = placed.groupBy("start_block").agg(F.count(F.lit(1)).alias("total_transactions"))
    metrics = placed.join(rows, "txid").groupBy("start_block").agg(aggregate.alias("metric"))
    per_period = totals.join(metrics, "start_block", "left")
    blocks = grid.blocks_in(F.col("start_block")).cast("double")
    metric = F.coalesce(F.col("metric"), F.lit(0)).cast("double")
    avg_tx = F.col("total_transactions").cast("double") / blocks
    return per_period.select(
        F.lit(name).alias("metric_name"), "start_block", grid.end(F.col("start_block")).alias("end_block"),
        metric.alias("metric"), F.col("total_transactions").cast("bigint").alias("total_transactions"),
        (metric / blocks).alias("metric_per_block"), avg_tx.alias("avg_tx_per_block"),
        F.when(avg_tx > 0, (metric / blocks) / avg_tx).otherwise(F.lit(0.0)).alias("normalized_ratio"))
