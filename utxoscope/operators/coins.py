"""What happens to coins: how long they rest, where mixed ones go, and which matches only embed data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import transaction_features
from utxoscope.operators.placement import tx_with_blocks
from utxoscope.operators.series import period_counts
from utxoscope.operators.spends import is_coinbase, resolve_inputs
from utxoscope.session import checkpointed
from utxoscope.sources.compact import with_packed_txids
from utxoscope.sources.ledger import Ledger

#: Start of the envelope that holds an inscribed file in a revealed script.
INSCRIPTION = "0063036f7264"


def named_spends(ledger: Ledger) -> DataFrame:
    """Distinct spends ``txid, output_index, spender`` by the outpoint they name.

    Coinbase inputs, which all name the same one, spend nothing.
    """
    return (ledger.tx_in.filter(~is_coinbase(F.col("prev_txid"), F.col("prev_index")))
            .select(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"), F.col("txid").alias("spender")).distinct())


def coinjoin_txids(ledger: Ledger, grid: PeriodGrid, resolved: DataFrame | None = None) -> DataFrame:
    """Distinct txids that look like CoinJoins in any period; ``resolved`` are the ledger's resolved inputs, if at hand."""
    return transaction_features(ledger, grid, resolved=resolved).filter(det.coinjoin()).select("txid").distinct()


def spent_coin_age(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Per period and for CoinJoins and others: inputs spent, the median and the highest age in blocks.

    The age is the difference between the lowest heights of the spending and the funding transaction;
    inputs where one of them is not placed, or whose output is unknown, are left out. The exact median
    keeps a count for each different age, of which there are no more than blocks.

    Spends and CoinJoins both start from the resolved inputs, so that Spark shuffles inputs and outputs once for both.
    """
    short = with_packed_txids(ledger)
    resolved = resolve_inputs(short.tx_in, short.tx_out, columns=("address",))
    heights = tx_with_blocks(short, grid).groupBy("txid").agg(F.min("height").alias("height"))
    mixes = coinjoin_txids(short, grid, resolved).select(F.col("txid").alias("spender"), F.lit(True).alias("is_coinjoin"))
    spends = (named_spends(replace(short, tx_in=resolved)).join(heights.withColumnRenamed("height", "created"), "txid")
              .join(heights.withColumnRenamed("txid", "spender"), "spender").join(mixes, "spender", "left"))
    age = F.col("height") - F.col("created")
    return (spends.groupBy(grid.start(F.col("height")).cast("bigint").alias("start_block"),
                           F.coalesce("is_coinjoin", F.lit(False)).alias("is_coinjoin"))
            .agg(F.count(F.lit(1)).alias("inputs"), F.percentile(age, 0.5).alias("median_age"),
                 F.max(age).cast("bigint").alias("max_age")))


def postmix_spending(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """Per period: CoinJoins, their outputs, and how many of these were remixed, merged, spent alone or not spent.

    An output is remixed when another CoinJoin spends it, and merged when its spender also spends
    another output of the same CoinJoin, which tells that both have one owner.
    """
    flagged = checkpointed(transaction_features(ledger, grid).select("start_block", "txid", det.coinjoin().alias("is_mix")))
    mixes = flagged.filter("is_mix").select("start_block", "txid")
    ids = mixes.select("txid").distinct()
    outputs = ledger.tx_out.select("txid", "output_index").distinct().join(ids, "txid", "left_semi")
    spends = (named_spends(ledger).join(outputs, ["txid", "output_index"], "left_semi")
              .withColumn("together", F.count(F.lit(1)).over(Window.partitionBy("txid", "spender")))
              .join(ids.select(F.col("txid").alias("spender"), F.lit(True).alias("by_mix")), "spender", "left"))
    fates = spends.groupBy("txid", "output_index").agg(
        F.when(F.bool_or("by_mix"), "remixed").when(F.max("together") > 1, "merged").otherwise("alone").alias("fate"))
    fate = F.coalesce("fate", F.lit("unspent"))
    classes = ("remixed", "merged", "alone", "unspent")
    by_mix = outputs.join(fates, ["txid", "output_index"], "left").groupBy("txid").agg(
        F.count(F.lit(1)).alias("outputs"), *[F.count_if(fate == c).alias(c) for c in classes])
    sums = mixes.join(by_mix, "txid").groupBy("start_block").agg(*[F.sum(c).alias(c) for c in ("outputs", *classes)])
    periods = flagged.groupBy("start_block").agg(F.count_if("is_mix").alias("mixes"))
    return periods.join(sums, "start_block", "left").select(
        F.col("start_block").cast("bigint").alias("start_block"), "mixes",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("outputs", *classes)])


def corrected_adoption(ledger: Ledger, witnesses: DataFrame, grid: PeriodGrid) -> DataFrame:
    """The four series without matches that merely embed data.

    A match counts as an inscription when a script that it reveals (``witnesses``: txid,
    witness_script) holds an inscribed file, else as a data output when it has a data carrier.
    """
    marked = (witnesses.filter(F.col("witness_script").contains(INSCRIPTION))
              .select("txid", F.lit(True).alias("marked")).distinct())
    inscribed = F.coalesce("marked", F.lit(False))
    counts = {}
    for name in det.STUDY_DETECTORS:
        match = det.detector(name)
        counts |= {f"{name}_all": match, f"{name}_inscribed": match & inscribed,
                   f"{name}_data": match & ~inscribed & det.data_carrier()}
    totals = period_counts(transaction_features(ledger, grid).join(marked, "txid", "left"), counts)
    rows = F.array(*[F.struct(F.lit(det.SERIES_NAMES[n]).alias("detector"), F.col(f"{n}_all").alias("heuristic_count"),
                              F.col(f"{n}_inscribed").alias("inscriptions"), F.col(f"{n}_data").alias("data_outputs"))
                     for n in det.STUDY_DETECTORS])
    corrected = F.col("heuristic_count") - F.col("inscriptions") - F.col("data_outputs")
    start = F.col("start_block")
    return totals.select("start_block", "total_transactions", F.inline(rows)).select(
        "detector", start.cast("bigint").alias("start_block"), grid.end(start).alias("end_block"), "heuristic_count",
        "inscriptions", "data_outputs", corrected.alias("corrected_count"), "total_transactions",
        (corrected / F.col("total_transactions")).alias("corrected_ratio"))
