"""Which inputs of a CoinJoin surely belong to which of its outputs, by their amounts alone.

Several people pay into a CoinJoin and each takes about as much out of it. If its inputs and outputs can be
split into two halves that each pay for themselves, the halves may belong to different people. An input and an output
that stay together in every such split have one owner, however the coins are mixed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators.coins import coinjoin_txids
from utxoscope.operators.spends import is_coinbase
from utxoscope.session import checkpointed
from utxoscope.sources.ledger import Ledger

#: Inputs, and outputs, up to which all splits are tried: 65,536 sums on each side.
MOST_COINS = 16
_FOUND = pa.struct([("splits", pa.int64()), ("pairs", pa.list_(pa.struct([("paid", pa.int32()), ("taken", pa.int32())])))])


def subset_sums(values: list[int]) -> np.ndarray:
    """The sum of every subset; bit k of a subset's place tells whether it has value k."""
    sums = np.zeros(1, np.int64)
    for value in values:
        sums = np.concatenate([sums, sums + value])
    return sums


def balanced_splits(paid: list[int], taken: list[int]) -> tuple[int, list[tuple[int, int]]]:
    """In how many ways a transaction falls into two that pay for themselves, and the pairs that none of them parts.

    ``taken`` has the positive output values, together at most those in ``paid``; what is left is the fee, of which
    each half pays some part. A pair names an input and an output by their places.
    """
    sums, outputs = subset_sums(paid), subset_sums(taken)
    fee = int(sums[-1] - outputs[-1])
    order = np.argsort(outputs, kind="stable")
    # The outputs that a set of inputs can pay for are neighbours by sum; none and all of them are no half.
    last = len(order) - 1
    low = np.clip(np.searchsorted(outputs[order], sums - fee, "left"), 1, None)
    high = np.maximum(low, np.minimum(np.searchsorted(outputs[order], sums, "right"), last))
    together = []
    for k in range(len(taken)):
        having = np.concatenate([[0], np.cumsum(order >> k & 1)])
        reach = np.minimum(high, len(order))
        without = (high > low) & (reach - low > having[reach] - having[np.minimum(low, len(order))])
        parted = int(np.bitwise_or.reduce(np.flatnonzero(without), initial=0))
        together += [(i, k) for i in range(len(paid)) if not parted >> i & 1]
    return int((high - low).sum()) // 2, sorted(together)


def _search(paid: pa.Array, taken: pa.Array) -> pa.Array:
    found = (balanced_splits(a, b) for a, b in zip(paid.to_pylist(), taken.to_pylist(), strict=True))
    return pa.array([{"splits": n, "pairs": [{"paid": i, "taken": k} for i, k in pairs]} for n, pairs in found], _FOUND)


def coinjoin_linkability(ledger: Ledger, grid: PeriodGrid, most_coins: int = MOST_COINS) -> DataFrame:
    """One row for each CoinJoin: how many ways its amounts can be split, and which inputs and outputs have one owner.

    Columns: ``txid, inputs, outputs, verdict, splits, links``. Outputs without value are left out. ``links`` lists
    ``prev_txid, prev_index, output_index`` of the inputs and outputs that belong together; without any split, these are
    all pairs. ``verdict`` is ``decided``, or tells why ``splits`` and ``links`` are null: ``unknown input`` (the ledger lacks
    an output that is spent), ``overspent`` (more comes out than goes in) or ``large`` (over ``most_coins`` inputs or
    outputs, too many to try all splits). Repeated rows count once.
    """
    mixes = checkpointed(coinjoin_txids(ledger, grid))
    created = ledger.tx_out.select("txid", "output_index", "value").distinct()
    spends = ledger.tx_in.select("txid", "prev_txid", "prev_index").distinct().join(mixes, "txid", "left_semi")
    values = (created.filter(~is_coinbase(F.col("txid"), F.col("output_index")))
              .select(F.col("txid").alias("prev_txid"), F.col("output_index").alias("prev_index"), "value"))
    paid = checkpointed(spends.join(values, ["prev_txid", "prev_index"], "left").select("txid", "prev_txid", "prev_index", "value"))
    taken = checkpointed(created.filter("value > 0").join(mixes, "txid", "left_semi"))

    totals = (paid.groupBy("txid").agg(F.count(F.lit(1)).alias("inputs"), F.count("value").alias("known"), F.sum("value").alias("paid_in"))
              .join(taken.groupBy("txid").agg(F.count(F.lit(1)).alias("outputs"), F.sum("value").alias("taken_out")), "txid", "left")
              .withColumn("outputs", F.coalesce("outputs", F.lit(0).cast("bigint"))))
    verdict = (F.when(F.col("known") < F.col("inputs"), "unknown input").when(F.col("taken_out") > F.col("paid_in"), "overspent")
               .when(F.greatest("inputs", "outputs") > most_coins, "large").otherwise("decided"))
    judged = checkpointed(totals.select("txid", "inputs", "outputs", verdict.alias("verdict")))

    # Only transactions of few coins are brought together, so these lists are short.
    small = judged.filter("verdict = 'decided'").select("txid")
    sides = (paid.join(small, "txid", "left_semi").groupBy("txid").agg(F.sort_array(F.collect_list(F.struct("prev_txid", "prev_index", "value"))).alias("paid"))
             .join(taken.join(small, "txid", "left_semi").groupBy("txid").agg(F.sort_array(F.collect_list(F.struct("output_index", "value"))).alias("taken")), "txid", "left")
             .withColumn("taken", F.coalesce("taken", F.array().cast("array<struct<output_index: bigint, value: bigint>>"))))
    search = F.arrow_udf(_search, "splits bigint, pairs array<struct<paid: int, taken: int>>")
    found = sides.withColumn("found", search(F.col("paid.value"), F.col("taken.value")))
    links = F.transform("found.pairs", lambda pair: F.struct(
        F.get("paid", pair["paid"])["prev_txid"].alias("prev_txid"), F.get("paid", pair["paid"])["prev_index"].alias("prev_index"),
        F.get("taken", pair["taken"])["output_index"].alias("output_index")))
    return judged.join(found.select("txid", "found.splits", links.alias("links")), "txid", "left").select("txid", "inputs", "outputs", "verdict", "splits", "links")
