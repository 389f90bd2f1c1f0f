"""Turning per-transaction flags into normalised per-period series.

A series has one row per period that holds at least one placed transaction
(empty periods vanish; periods without matches stay with count 0):

    start_block, end_block, heuristic_count, total_transactions,
    avg_per_block, avg_tx_per_block, normalized_ratio

``avg_per_block`` and ``avg_tx_per_block`` divide by the period's height span;
``normalized_ratio`` is ``avg_per_block / avg_tx_per_block`` in that order (0 when
the divisor is not positive). All detectors are counted by a single
``groupBy(start_block)``, which aggregates partially on every map task, so the
shuffle carries one row per period and task whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.functions.stats import guarded_ratio

SERIES_COLUMNS = ("start_block", "end_block", "heuristic_count", "total_transactions",
                  "avg_per_block", "avg_tx_per_block", "normalized_ratio")
STUDY_COLUMNS = ("detector", *SERIES_COLUMNS)


def period_counts(flags: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Per start_block: total_transactions and a count of true values per named column.

    ``flags`` must hold one row per (start_block, txid).
    """
    aggs = [F.count(F.lit(1)).alias("total_transactions")]
    aggs += [F.count_if(cond).alias(name) for name, cond in counts.items()]
    return flags.groupBy("start_block").agg(*aggs)


def _series_exprs(grid: PeriodGrid, count_column: str = "heuristic_count") -> list[Column]:
    start = F.col("start_block")
    blocks = grid.blocks_in(start).cast("double")
    count = F.coalesce(F.col(count_column), F.lit(0)).cast("bigint")
    avg_per_block = count.cast("double") / blocks
    avg_tx = F.col("total_transactions").cast("double") / blocks
    exprs = [start.cast("bigint"), grid.end(start), count,
             F.col("total_transactions").cast("bigint"), avg_per_block, avg_tx,
             F.when(avg_tx > 0, avg_per_block / avg_tx).otherwise(F.lit(0.0))]
    return [e.alias(n) for n, e in zip(SERIES_COLUMNS, exprs)]


def normalize(counts: DataFrame, grid: PeriodGrid, count_column: str = "heuristic_count") -> DataFrame:
    """Series columns from (start_block, total_transactions, <count_column>)."""
    return counts.select(*_series_exprs(grid, count_column))


def long_series(counts: DataFrame, grid: PeriodGrid, labels: dict[str, str]) -> DataFrame:
    """Unpivot several count columns into one long series keyed by (detector, start_block).

    ``labels`` maps a count column of ``counts`` to the detector name it carries.
    """
    pairs = F.array(*[F.struct(F.lit(label).alias("detector"), F.col(column).alias("heuristic_count"))
                      for column, label in labels.items()])
    exploded = (counts.select("start_block", "total_transactions", F.explode(pairs).alias("_d"))
                .select("start_block", "total_transactions", "_d.detector", "_d.heuristic_count"))
    return exploded.select("detector", *_series_exprs(grid))


def detector_totals(study: DataFrame) -> DataFrame:
    """Per detector: summed matches and summed transactions over its periods."""
    return (study.groupBy("detector")
            .agg(F.sum("heuristic_count").cast("bigint").alias("total_matches"),
                 F.sum("total_transactions").cast("bigint").alias("total_transactions")))


def detector_summary(study: DataFrame) -> DataFrame:
    """Per detector: totals, blocks covered, matches per block and overall ratio (ratios of sums)."""
    totals = (study.groupBy("detector")
              .agg(F.sum("heuristic_count").cast("bigint").alias("total_matches"),
                   F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                   F.sum(F.col("end_block") - F.col("start_block") + 1).cast("bigint").alias("total_blocks")))
    return totals.select(
        "detector", "total_matches", "total_transactions", "total_blocks",
        guarded_ratio(F.col("total_matches"), F.col("total_blocks"), None).alias("avg_per_block"),
        guarded_ratio(F.col("total_matches"), F.col("total_transactions"), 0.0).alias("overall_ratio"),
    )


def summary_report(summary: DataFrame) -> DataFrame:
    """Printable summary lines: upper-case name, integer text and 6-decimal ratios."""
    def fixed(value: Column, divisor: Column) -> Column:
        return F.when(divisor > 0, F.format_string("%.6f", value))

    return summary.select(
        F.upper("detector").alias("name"),
        F.col("total_matches").cast("string").alias("total_matches"),
        F.col("total_transactions").cast("string").alias("total_transactions"),
        F.col("total_blocks").cast("string").alias("total_blocks"),
        fixed(F.try_divide(F.col("total_matches").cast("double"), F.col("total_blocks").cast("double")),
              F.col("total_blocks")).alias("avg_per_block"),
        fixed(F.try_divide(F.col("total_matches").cast("double"), F.col("total_transactions").cast("double")),
              F.col("total_transactions")).alias("overall_ratio"),
    )


def active_periods(study: DataFrame) -> DataFrame:
    """Only the periods where a detector matched at least one transaction."""
    return study.filter(F.col("heuristic_count") > 0)
