"""The written CoinSwap criterion: paired 2-of-2 outputs of unconnected transactions.

A CoinSwap leaves two 2-of-2 multisig outputs of similar value, created close
together in unrelated transactions. The criterion made exact here:

* a *swap output* is an outpoint recognised as 2-of-2 multisig (by locking or
  by unlocking script), with a known positive value, created by a placed
  transaction that has no data-carrier output (script starting ``6a``); it
  stands at every height its transaction is placed at;
* two swap outputs *pair* when their transactions differ, their heights are at
  most ``max_gap`` apart and their values are within 15 percent of the larger
  one: ``100 * |a - b| < 15 * max(a, b)``, in integers ``17 * max < 20 * min``;
* two transactions are *connected* when either spends an output of the other, or both spend outputs
  of the same transaction (coinbase inputs spend none);
* a transaction matches when one of its swap outputs pairs with a swap output
  of a transaction it is not connected to. It counts in every period it is
  placed in, like every other detector.

Call a transaction and those that fund it its *ties*. Two transactions are the same or connected
exactly when they have a tie in common, so one list for each transaction decides both.

The search needs one partner for each transaction, not all of them. Swap outputs are put into cells of
neighbouring heights and similar values; partners are in the same or an adjacent cell. In each round
a transaction is compared with a few outputs of these cells, in an order set by a hash, and only
those without a partner so far go on to the next round, which compares more. One case would compare
everything with everything: a busy funder whose spenders fill a cell. So each cell knows its most
frequent tie, and who has that tie is compared only with outputs that lack it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.functions import scripts
from utxoscope.operators.multisig import multisig_outpoints
from utxoscope.operators.placement import grid_for, tx_with_blocks
from utxoscope.session import checkpointed
from utxoscope.sources.ledger import COINBASE_PREV_TXID, Ledger

DEFAULT_MAX_GAP = 10
# Values a and b are within 15 percent of the larger one when 17 * max(a, b) < 20 * min(a, b).
RATIO_LOW, RATIO_HIGH = 17, 20

#: Outputs of a cell that the first round compares; each further round compares so many times more.
FIRST_ROUND, GROWTH = 8, 16


def swap_outputs(ledger: Ledger) -> DataFrame:
    """Distinct (txid, output_index, height, value) of every swap output."""
    outs = ledger.tx_out
    marked = multisig_outpoints(outs, ledger.tx_in).select("txid", "output_index")
    valued = (marked.join(outs.select("txid", "output_index", "value"), ["txid", "output_index"], "inner")
              .filter(F.col("value") > 0))
    carriers = outs.filter(scripts.op_return_hex(F.col("script_pubkey"))).select("txid")
    placed = tx_with_blocks(ledger, grid_for(ledger)).select("txid", "height")
    return (valued.join(carriers, "txid", "left_anti")
            .join(placed, "txid", "inner")
            .select("txid", "output_index", "height", "value")
            .distinct())


def transaction_ties(ledger: Ledger, txids: DataFrame) -> DataFrame:
    """Per txid the ties (itself and its funders) that it shares with another of ``txids``; no row without any."""
    ids = txids.select("txid").distinct()
    funders = (ledger.tx_in.select("txid", F.col("prev_txid").alias("tie"))
               .filter(F.col("tie") != F.lit(COINBASE_PREV_TXID))
               .join(ids, "txid", "left_semi"))
    ties = funders.unionByName(ids.select("txid", F.col("txid").alias("tie"))).distinct()
    shared = ties.groupBy("tie").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return ties.join(shared, "tie", "left_semi").groupBy("txid").agg(F.collect_set("tie").alias("ties"))


def _pairs(a: Column, b: Column) -> Column:
    """Whether two values are within 15 percent; in decimals, as 20 times a value can exceed 64 bits."""
    a, b = a.cast("decimal(20,0)"), b.cast("decimal(20,0)")
    return F.greatest(a, b) * RATIO_LOW < F.least(a, b) * RATIO_HIGH


def swap_matches(ledger: Ledger, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Distinct txids meeting the written CoinSwap criterion."""
    if max_gap < 0:
        raise ValueError("max_gap must be at least 0")
    outputs = checkpointed(swap_outputs(ledger))
    # A little wider than the ratio, so that rounding cannot move a partner beyond the next cell.
    width = 1.0001 * math.log(RATIO_HIGH / RATIO_LOW)
    cell = (F.floor(F.col("height") / (max_gap + 1)).alias("height_cell"), F.floor(F.log("value") / width).alias("value_cell"))
    # A number from 0 to 1 that says when others are compared with the output.
    turn = F.xxhash64("txid", "output_index", "height").bitwiseAND((1 << 52) - 1) / (1 << 52)
    points = (outputs.join(transaction_ties(ledger, outputs), "txid", "left")
              .select("txid", "height", "value", F.coalesce("ties", F.array().cast("array<string>")).alias("ties"),
                      *cell, turn.alias("_turn")))
    points = checkpointed(points)

    keys = ["height_cell", "value_cell"]
    sizes = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    tied = points.select(*keys, F.explode("ties").alias("tie")).groupBy(*keys, "tie").agg(F.count(F.lit(1)).alias("_n"))
    cells = checkpointed(sizes.join(tied.groupBy(*keys).agg(F.max_by("tie", F.struct("_n", "tie")).alias("common")), keys, "left"))

    has_common = F.coalesce(F.array_contains("ties", F.col("common")), F.lit(False))
    partners = points.join(cells, keys).select(
        *keys, F.col("txid").alias("p_txid"), F.col("height").alias("p_height"), F.col("value").alias("p_value"),
        F.col("ties").alias("p_ties"), (F.col("_turn") * F.col("size")).alias("_place"), has_common.alias("p_common"))
    near = {k: F.explode(F.array(*[F.col(k) + step for step in (-1, 0, 1)])) for k in keys}
    around = points.select("txid", "height", "value", "ties", near["height_cell"].alias("height_cell"), "value_cell")
    waiting = around.withColumn("value_cell", near["value_cell"]).join(cells, keys).withColumn("is_common", has_common)

    found, begin, end = None, 0, FIRST_ROUND
    largest = cells.agg(F.max("size")).first()[0] or 0
    while begin < largest:
        compared = partners.filter((F.col("_place") >= begin) & (F.col("_place") < end))
        hits = (waiting.join(compared, keys)
                .filter((F.col("txid") != F.col("p_txid")) & ~(F.col("is_common") & F.col("p_common"))
                        & (F.abs(F.col("height") - F.col("p_height")) <= max_gap) & _pairs(F.col("value"), F.col("p_value"))
                        & ~F.arrays_overlap("ties", "p_ties"))
                .select("txid").distinct())
        found = checkpointed(hits if found is None else found.unionByName(hits))
        begin, end = end, end * GROWTH
        if begin < largest:
            waiting = checkpointed(waiting.filter(F.col("size") > begin).join(found, "txid", "left_anti"))
            if waiting.isEmpty():
                break
    return found if found is not None else outputs.select("txid").distinct()
