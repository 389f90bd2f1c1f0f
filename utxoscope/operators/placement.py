"""Placing transactions at block heights and in periods.

A ``txs`` row names the block that holds it. Joining it to ``blocks`` gives
the transaction a height ("a placement"); rows naming an unknown block are
dropped. A txid may be placed more than once (stale blocks, reused coinbase
ids), and every statistic counts distinct txids per period.

``blocks`` has one row per block, far fewer than transactions, so it is
broadcast when its row count (known from the grid anchoring) is below
``MAX_BROADCAST_BLOCKS``; above that, the planner falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import DEFAULT_PERIOD_LENGTH, PeriodGrid, period_grid
from utxoscope.sources.ledger import Ledger

# Largest blocks table broadcast to every task: at about 100 bytes per projected
# row this is at most ~200 MB, enough for any chain height seen so far.
MAX_BROADCAST_BLOCKS = 2_000_000


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its known row count is within ``max_rows``."""
    return F.broadcast(df) if 0 <= rows <= max_rows else df


def block_range(blocks: DataFrame) -> DataFrame:
    """Lowest and highest height (``lo``, ``hi``); no row for an empty table."""
    return (blocks.agg(F.min("height").alias("lo"), F.max("height").alias("hi"))
            .filter(F.col("lo").isNotNull()))


def grid_for(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH) -> PeriodGrid:
    return period_grid(ledger.blocks, period_length)


def tx_with_blocks(ledger: Ledger, grid: PeriodGrid | None = None,
                   max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS) -> DataFrame:
    """One row per ``txs`` row whose block is known: txid, block_hash, height, block_time."""
    grid = grid or grid_for(ledger)
    side = bounded_broadcast(ledger.blocks.select("block_hash", "height", "block_time"),
                             grid.block_rows, max_broadcast_blocks)
    return (ledger.txs.select("txid", "block_hash")
            .join(side, "block_hash", "inner")
            .select("txid", "block_hash", "height", "block_time"))


def placements(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Placed txs rows with their period: txid, block_hash, height, start_block."""
    side = bounded_broadcast(ledger.blocks.select("block_hash", "height"),
                             grid.block_rows, MAX_BROADCAST_BLOCKS)
    return (ledger.txs.select("txid", "block_hash")
            .join(side, "block_hash", "inner")
            .withColumn("start_block", grid.start(F.col("height"))))


def tx_periods(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """One row per distinct (start_block, txid) placed, with its placement count.

    The rows are hash-partitioned by txid, the key every per-transaction
    feature is aggregated on, so the feature join reuses this partitioning.
    """
    return (placements(ledger, grid)
            .repartition("txid")
            .groupBy("txid", "start_block")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("end_block", grid.end(F.col("start_block")))
            .select("start_block", "end_block", "txid", "occurrences"))


def tx_periods_multi(ledger: Ledger, grid: PeriodGrid, lengths: list[int]) -> DataFrame:
    """Like ``tx_periods`` for several period lengths at once, keyed by period_length too.

    The blocks join and the shuffle by txid run once for all lengths.
    """
    for length in lengths:
        grid.with_length(length)  # validates the length
    placed = placements(ledger, grid).select("txid", "height")
    starts = F.array(*[F.struct(F.lit(int(length)).cast("bigint").alias("period_length"),
                                grid.with_length(length).start(F.col("height")).alias("start_block"))
                       for length in lengths])
    return (placed.select("txid", F.explode(starts).alias("_p"))
            .select("txid", "_p.period_length", "_p.start_block")
            .repartition("txid")
            .groupBy("txid", "period_length", "start_block")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("end_block", F.least(F.col("start_block") + F.col("period_length") - 1,
                                             F.lit(grid.hi)).cast("bigint")))


def period_stats_from_counts(totals: DataFrame, grid: PeriodGrid) -> DataFrame:
    """Period statistics from (start_block, total_transactions)."""
    blocks = grid.blocks_in(F.col("start_block"))
    return totals.select(
        F.col("start_block").cast("bigint"),
        grid.end(F.col("start_block")).alias("end_block"),
        F.col("total_transactions").cast("bigint"),
        blocks.alias("blocks_in_period"),
        (F.col("total_transactions").cast("double") / blocks.cast("double")).alias("avg_tx_per_block"),
    )


def period_stats(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH,
                 grid: PeriodGrid | None = None) -> DataFrame:
    """Distinct placed transactions per non-empty period, its span and mean per block."""
    grid = grid or grid_for(ledger, period_length)
    totals = (placements(ledger, grid)
              .groupBy("start_block")
              .agg(F.count_distinct("txid").alias("total_transactions")))
    return period_stats_from_counts(totals, grid)


def distinct_period_transactions(ledger: Ledger, grid: PeriodGrid | None = None) -> DataFrame:
    """Per period: distinct placed txids and placed rows."""
    grid = grid or grid_for(ledger)
    return (tx_periods(ledger, grid)
            .groupBy("start_block")
            .agg(F.count(F.lit(1)).alias("distinct_txids"),
                 F.sum("occurrences").cast("bigint").alias("placements")))


def height_range_slice(ledger: Ledger, lo: int, hi: int) -> DataFrame:
    """Distinct txids with a placement in the inclusive height range [lo, hi]."""
    blocks = ledger.blocks.filter(F.col("height").between(lo, hi)).select("block_hash", "height")
    return (ledger.txs.select("txid", "block_hash")
            .join(blocks, "block_hash", "inner")
            .groupBy("txid")
            .agg(F.min("height").alias("min_height"), F.max("height").alias("max_height")))
