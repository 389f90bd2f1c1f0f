"""Data-quality reports: what the period series silently drop or double count.

Each report explains a gap between the raw tables and the series: inputs that
resolve to nothing, transactions whose block is unknown, txids placed more
than once, heights with competing blocks, grid periods without transactions,
and output script shapes the stealth detector's length tests keep or miss.

Per-period reports never join raw rows to placements; they aggregate per txid
first and multiply by the placement count, so a transaction with many rows
costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators.placement import MAX_BROADCAST_BLOCKS, bounded_broadcast, placements, tx_periods
from utxoscope.operators.spends import is_coinbase
from utxoscope.sources.ledger import Ledger


def _per_period(periods: DataFrame, per_txid: DataFrame, columns: list[str]) -> DataFrame:
    """Sum per-txid counts over the placements of each period (occurrences times count)."""
    joined = periods.join(per_txid, "txid", "left")
    return joined.groupBy("start_block").agg(*[
        F.sum(F.col("occurrences") * F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
        for c in columns])


def unresolved_inputs_by_period(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Per period: input rows of placed transactions, coinbase inputs, other unresolved inputs."""
    keys = ["prev_txid", "prev_index"]
    ins = ledger.tx_in.select("txid", *keys)
    marker = is_coinbase(F.col("prev_txid"), F.col("prev_index"))
    outpoints = ledger.tx_out.select(F.col("txid").alias("prev_txid"),
                                     F.col("output_index").alias("prev_index")).distinct()
    # Coinbase inputs are counted apart and never enter the outpoint join.
    unresolved = (ins.filter(~marker | F.col("prev_txid").isNull() | F.col("prev_index").isNull())
                  .join(outpoints, keys, "left_anti")
                  .groupBy("txid").agg(F.count(F.lit(1)).alias("unresolved_other")))
    totals = ins.groupBy("txid").agg(F.count(F.lit(1)).alias("inputs"),
                                     F.count_if(marker).alias("coinbase"))
    per_txid = totals.join(unresolved, "txid", "left")
    return _per_period(tx_periods(ledger, grid), per_txid, ["inputs", "coinbase", "unresolved_other"])


def orphan_transactions(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Distinct (txid, block_hash) naming no known block, and whether the txid is placed elsewhere."""
    known = bounded_broadcast(ledger.blocks.select("block_hash").distinct()
                              .withColumn("_known", F.lit(True)), grid.block_rows, MAX_BROADCAST_BLOCKS)
    marked = ledger.txs.select("txid", "block_hash").join(known, "block_hash", "left")
    orphans = marked.filter(F.col("_known").isNull()).select("txid", "block_hash").distinct()
    placed = (marked.filter(F.col("_known")).select("txid").distinct()
              .withColumn("placed_elsewhere", F.lit(True)))
    return (orphans.join(placed, "txid", "left")
            .select("txid", "block_hash",
                    F.coalesce(F.col("placed_elsewhere"), F.lit(False)).alias("placed_elsewhere")))


def repeated_txids(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Txids placed in at least two distinct blocks, with height span and period count."""
    placed = placements(ledger, grid)
    return (placed.groupBy("txid")
            .agg(F.count_distinct("block_hash").alias("block_count"),
                 F.min("height").alias("min_height"), F.max("height").alias("max_height"),
                 F.count_distinct("start_block").alias("periods"))
            .filter(F.col("block_count") >= 2))


def competing_blocks(ledger: Ledger) -> DataFrame:
    """Blocks at heights held by two or more blocks, with their transaction counts."""
    by_height = Window.partitionBy("height")
    contested = (ledger.blocks.select("height", "block_hash", "block_time")
                 .withColumn("_n", F.count(F.lit(1)).over(by_height))
                 .filter(F.col("_n") >= 2).drop("_n"))
    tx_counts = ledger.txs.groupBy("block_hash").agg(F.count(F.lit(1)).alias("tx_count"))
    return (contested.join(tx_counts, "block_hash", "left")
            .select("height", "block_hash", "block_time",
                    F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count")))


def grid_periods(spark: SparkSession, grid: PeriodGrid) -> DataFrame:
    """Every period of the grid from lo to hi (start_block, end_block), generated by Spark."""
    if grid.empty:
        return spark.createDataFrame([], "start_block bigint, end_block bigint")
    count = (grid.hi - grid.lo) // grid.length + 1
    start = (F.lit(grid.lo) + F.col("id") * F.lit(grid.length)).cast("bigint")
    return spark.range(count).select(start.alias("start_block")).withColumn(
        "end_block", grid.end(F.col("start_block")))


def empty_periods(spark: SparkSession, ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Grid periods holding no placed transaction, with the distinct block heights inside them."""
    occupied = placements(ledger, grid).select("start_block").distinct()
    heights = (ledger.blocks.select(grid.start(F.col("height")).alias("start_block"), "height")
               .groupBy("start_block").agg(F.count_distinct("height").alias("blocks_with_rows")))
    return (grid_periods(spark, grid)
            .join(occupied, "start_block", "left_anti")
            .join(heights, "start_block", "left")
            .select("start_block", "end_block",
                    F.coalesce(F.col("blocks_with_rows"), F.lit(0)).cast("bigint").alias("blocks_with_rows")))


def stealth_script_census(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Per period: placed outputs in each near-stealth script shape (repeats count)."""
    s = F.col("script_pubkey")
    n = F.length(s)
    data = s.startswith("6a26")
    key = s.startswith("2102") | s.startswith("2103")
    shapes = {
        "d70": data & (n == 70),
        "d80": data & (n == 80),
        "d_other": data & (n != 70) & (n != 80),
        "k68": key & (n == 68),
        "k70ac": key & (n == 70) & s.endswith("ac"),
    }
    per_txid = ledger.tx_out.groupBy("txid").agg(*[F.count_if(c).alias(k) for k, c in shapes.items()])
    return _per_period(tx_periods(ledger, grid), per_txid, list(shapes))


def period_output_value(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Per period: total output value of placed transactions, per block and per transaction."""
    per_txid = ledger.tx_out.groupBy("txid").agg(F.sum("value").alias("output_value"))
    periods = tx_periods(ledger, grid)
    joined = periods.join(per_txid, "txid", "left")
    per_period = joined.groupBy("start_block").agg(
        F.sum(F.col("occurrences") * F.coalesce(F.col("output_value"), F.lit(0))).cast("bigint")
        .alias("output_value"),
        F.count(F.lit(1)).alias("total_transactions"))
    blocks = grid.blocks_in(F.col("start_block")).cast("double")
    return per_period.select(
        "start_block", grid.end(F.col("start_block")).alias("end_block"), "output_value",
        (F.col("output_value").cast("double") / blocks).alias("value_per_block"),
        (F.col("output_value").cast("double") / F.col("total_transactions").cast("double")).alias("value_per_tx"))


def address_reuse_by_period(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Per period: outputs of its distinct placed transactions and how concentrated their addresses are.

    outputs (rows, NULL addresses included), addressed_outputs, distinct_addresses,
    reused_outputs (outputs whose address receives at least two outputs in the
    period), top_address_outputs (outputs of the busiest address) and
    top_address_share = top_address_outputs / addressed_outputs. Counting by
    (period, address) aggregates partially on every map task, so a service
    address that receives a large share of all outputs costs one row per task.
    """
    per_txid = ledger.tx_out.groupBy("txid", "address").agg(F.count(F.lit(1)).alias("n"))
    rows = tx_periods(ledger, grid).select("start_block", "txid").join(per_txid, "txid", "inner")
    per_address = rows.groupBy("start_block", "address").agg(F.sum("n").alias("n"))
    addressed = F.col("address").isNotNull()
    per_period = per_address.groupBy("start_block").agg(
        F.sum("n").cast("bigint").alias("outputs"),
        F.coalesce(F.sum(F.when(addressed, F.col("n"))), F.lit(0)).cast("bigint").alias("addressed_outputs"),
        F.count("address").alias("distinct_addresses"),
        F.coalesce(F.sum(F.when(addressed & (F.col("n") >= 2), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("reused_outputs"),
        F.coalesce(F.max(F.when(addressed, F.col("n"))), F.lit(0)).cast("bigint").alias("top_address_outputs"))
    return per_period.withColumn("top_address_share", F.when(
        F.col("addressed_outputs") > 0,
        F.col("top_address_outputs").cast("double") / F.col("addressed_outputs").cast("double")))
