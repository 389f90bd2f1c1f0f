"""Bare 2-of-2 multisig outputs, the building block of the written CoinSwap criterion.

An outpoint qualifies when its locking script is exactly a 2-of-2 multisig
script, or when an input that spends it carries the redeem script at the end
of its unlocking script (the output itself may be outside the data). Witness
spends are invisible: the ledger has no witness column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions import scripts


def multisig_outpoints(tx_out: DataFrame, tx_in: DataFrame) -> DataFrame:
    """Distinct qualifying outpoints: txid, output_index, seen_in = script, spend or both."""
    script = F.col("script_pubkey")
    by_script = (tx_out.filter(script.startswith("52") & script.endswith("52ae")
                               & scripts.multisig_2of2_script(script))
                 .select("txid", "output_index", F.lit(True).alias("_s"), F.lit(False).alias("_p")))
    sig = F.col("script_sig")
    by_spend = (tx_in.filter(sig.endswith("52ae") & scripts.multisig_2of2_spend(sig))
                .select(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"),
                        F.lit(False).alias("_s"), F.lit(True).alias("_p")))
    merged = (by_script.unionByName(by_spend)
              .groupBy("txid", "output_index")
              .agg(F.bool_or("_s").alias("_s"), F.bool_or("_p").alias("_p")))
    seen = (F.when(F.col("_s") & F.col("_p"), F.lit("both"))
            .when(F.col("_s"), F.lit("script")).otherwise(F.lit("spend")))
    return merged.select("txid", "output_index", seen.alias("seen_in"))
