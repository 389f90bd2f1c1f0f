"""Approximate period statistics and series with mergeable distinct-count sketches.

``approx_count_distinct`` (HyperLogLog++) aggregates partially on every map
task and merges fixed-size sketches, so the per-period distinct counts need no
shuffle of transaction ids: for period statistics the only shuffle carries one
sketch per period and task. For the series, detector flags still need the
per-transaction features; the sketches replace the per-(period, txid)
deduplication and the counting that follows it. Relative standard error is
``rsd`` (default 1%); small counts are close to exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import attach_features
from utxoscope.operators.placement import period_stats_from_counts, placements
from utxoscope.operators.series import long_series
from utxoscope.sources.ledger import Ledger

DEFAULT_RSD = 0.01


def period_stats_approx(ledger: Ledger, grid: PeriodGrid, rsd: float = DEFAULT_RSD) -> DataFrame:
    totals = (placements(ledger, grid).groupBy("start_block")
              .agg(F.approx_count_distinct("txid", rsd).alias("total_transactions")))
    return period_stats_from_counts(totals, grid)


def adoption_approx(ledger: Ledger, grid: PeriodGrid, rsd: float = DEFAULT_RSD) -> DataFrame:
    """The four study series with sketch-based counts of transactions and matches."""
    placed = placements(ledger, grid).select("txid", "start_block").repartition("txid")
    rows = placed.withColumn("occurrences", F.count(F.lit(1)).over(Window.partitionBy("txid", "start_block")))
    feats = attach_features(rows, ledger)
    aggs = [F.approx_count_distinct("txid", rsd).alias("total_transactions")]
    aggs += [F.approx_count_distinct(F.when(det.detector(n), F.col("txid")), rsd).alias(n)
             for n in det.STUDY_DETECTORS]
    counts = feats.groupBy("start_block").agg(*aggs)
    return long_series(counts, grid, {n: det.SERIES_NAMES[n] for n in det.STUDY_DETECTORS})
