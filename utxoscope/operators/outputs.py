"""Per-transaction aggregates over outputs, and output-level selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions import scripts


def output_features(tx_out: DataFrame) -> DataFrame:
    """Per txid over all its output rows, exact repeats included.

    output_count (rows), valued_outputs (non-null values), output_addresses
    (distinct non-null addresses), value_mean, value_stddev_pop, value_range and
    one flag per script shape of interest. Aggregation is partial per map
    partition, so a transaction with very many outputs costs one row per
    partition in the shuffle, not one per output.
    """
    script = F.col("script_pubkey")
    return (tx_out
            .groupBy("txid")
            .agg(F.count(F.lit(1)).alias("output_count"),
                 F.count("value").alias("valued_outputs"),
                 F.count_distinct("address").alias("output_addresses"),
                 F.avg("value").alias("value_mean"),
                 F.stddev_pop("value").alias("value_stddev_pop"),
                 (F.max("value") - F.min("value")).cast("bigint").alias("value_range"),
                 F.coalesce(F.bool_or(scripts.op_return_text(script)), F.lit(False)).alias("has_op_return_text"),
                 F.coalesce(F.bool_or(scripts.op_return_hex(script)), F.lit(False)).alias("has_op_return_hex"),
                 F.coalesce(F.bool_or(scripts.stealth_script(script)), F.lit(False)).alias("has_stealth_script"),
                 F.coalesce(F.bool_or(scripts.stealth_documented(script)), F.lit(False))
                 .alias("has_stealth_documented"),
                 F.coalesce(F.bool_or(scripts.multisig_2of2_script(script)), F.lit(False))
                 .alias("has_multisig_script")))


def op_return_outputs(tx_out: DataFrame, mode: str = "text") -> DataFrame:
    """Data-carrier outputs, repeats kept: txid, output_index, value, script_pubkey, mode."""
    if mode not in ("text", "hex"):
        raise ValueError(f"unknown mode {mode!r}; use 'text' or 'hex'")
    return (tx_out.filter(scripts.data_carrier(F.col("script_pubkey"), mode))
            .select("txid", "output_index", "value", "script_pubkey", F.lit(mode).alias("mode")))


def stealth_outputs(tx_out: DataFrame) -> DataFrame:
    """Outputs with a stealth-marker shape, repeats kept, labelled data or pubkey."""
    shape = scripts.stealth_shape(F.col("script_pubkey"))
    return (tx_out.select("txid", "output_index", "script_pubkey", shape.alias("shape"))
            .filter(F.col("shape").isNotNull()))
