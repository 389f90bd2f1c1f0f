"""Detectors: boolean columns over the per-transaction feature table.

Each detector is a named predicate; thresholds are keyword arguments with the
study's defaults. Detectors are independent, so one transaction may match
several. A transaction counts once per period however often it is placed
there (the feature table has one row per period and txid).

* CoinSwap: no data-carrier output, at least 2 distinct spent addresses and 2
  distinct output addresses, output value range at most 200,000 satoshis and
  input-weighted value variation below 0.15.
* CoinJoin: at least one resolved input, at least 4 distinct output addresses,
  and at least half as many distinct funding transactions (true division).
* CoinShuffle: at least 3 distinct funding transactions, as many as distinct
  output addresses, and a variation below 0.0001 where values are weighted by
  resolved inputs and by placements in the period.
* Stealth: any output script with a stealth-marker shape; inputs are not read.

The "documented" variants follow the criteria as written in the study's method
description (raw row counts, plain sample deviation, 6a26 prefix at any
length); they are separate detectors, not corrections of the ones above.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from utxoscope.functions.stats import population_variation, weighted_variation

# The four detectors of the adoption study and the names their series carry.
STUDY_DETECTORS = ("coinswap", "coinjoin", "coinshuffle", "stealth")
SERIES_NAMES = {
    "coinswap": "coinswap_optimized",
    "coinjoin": "coinjoin_optimized",
    "coinshuffle": "coinshuffle_optimized",
    "stealth": "stealthaddress_optimized",
}


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def coinswap_variation(weighting: str = "inputs") -> Column:
    """Value variation as the CoinSwap rule uses it, or a plain form for comparison."""
    sd, mean = F.col("value_stddev_pop"), F.col("value_mean")
    n = F.col("valued_outputs")
    if weighting == "inputs":
        return weighted_variation(sd, mean, F.col("resolved_inputs") * n)
    if weighting == "sample":
        return weighted_variation(sd, mean, n)
    if weighting == "population":
        return population_variation(sd, mean, n)
    raise ValueError(f"unknown weighting {weighting!r}")


def coinshuffle_variation(weighting: str = "inputs") -> Column:
    """Value variation as the CoinShuffle rule uses it (placements x inputs x values)."""
    if weighting == "inputs":
        n_values = F.col("occurrences") * F.col("resolved_inputs") * F.col("valued_outputs")
        return weighted_variation(F.col("value_stddev_pop"), F.col("value_mean"), n_values)
    return coinswap_variation(weighting)


def coinswap(min_addresses: int = 2, max_variation: float = 0.15, max_range: int = 200_000,
             op_return: str = "text", weighting: str = "inputs") -> Column:
    if op_return == "text":
        carrier = F.col("has_op_return_text")
    elif op_return == "hex":
        carrier = F.col("has_op_return_hex")
    else:
        raise ValueError(f"unknown op_return mode {op_return!r}; use 'text' or 'hex'")
    return _flag(~carrier
                 & (F.col("resolved_inputs") > 0)
                 & (F.col("output_count") > 0)
                 & (F.col("input_addresses") >= min_addresses)
                 & (F.col("output_addresses") >= min_addresses)
                 & (F.col("value_range") <= max_range)
                 & (coinswap_variation(weighting) < max_variation))


def coinjoin(min_outputs: int = 4) -> Column:
    return _flag((F.col("resolved_inputs") > 0)
                 & (F.col("output_count") > 0)
                 & (F.col("output_addresses") >= min_outputs)
                 & (F.col("funding_txs") * 2 >= F.col("output_addresses")))


def coinshuffle(min_inputs: int = 3, max_variation: float = 0.0001, weighting: str = "inputs") -> Column:
    return _flag((F.col("resolved_inputs") > 0)
                 & (F.col("output_count") > 0)
                 & (F.col("funding_txs") >= min_inputs)
                 & (F.col("funding_txs") == F.col("output_addresses"))
                 & (coinshuffle_variation(weighting) < max_variation))


def stealth() -> Column:
    return _flag(F.col("has_stealth_script"))


def coinjoin_documented(min_outputs: int = 4) -> Column:
    """At least ``min_outputs`` output rows and at least half as many input rows."""
    i, o = F.col("input_rows"), F.col("output_count")
    return _flag((o >= min_outputs) & (i >= 1) & (i * 2 >= o))


def coinshuffle_documented(min_inputs: int = 3, max_variation: float = 0.0001) -> Column:
    """Equal raw input and output rows, at least ``min_inputs``, plain sample variation."""
    i, o = F.col("input_rows"), F.col("output_count")
    return _flag((i == o) & (o >= min_inputs) & (coinswap_variation("sample") < max_variation))


def stealth_documented() -> Column:
    return _flag(F.col("has_stealth_documented"))


def coinswap_hex() -> Column:
    """CoinSwap with the data-carrier exclusion applied to hex scripts."""
    return coinswap(op_return="hex")


def data_carrier() -> Column:
    """Any output that embeds data: a 6a script or OP_RETURN text."""
    return _flag(F.col("has_op_return_hex") | F.col("has_op_return_text"))


# Detectors by name, as used by the study, the sweeps and the comparison reports.
DETECTORS: dict[str, Callable[..., Column]] = {
    "coinswap": coinswap,
    "coinjoin": coinjoin,
    "coinshuffle": coinshuffle,
    "stealth": stealth,
    "coinswap_hex": coinswap_hex,
    "coinjoin_documented": coinjoin_documented,
    "coinshuffle_documented": coinshuffle_documented,
    "stealth_documented": stealth_documented,
    "data_carrier": data_carrier,
}


def detector(name: str, **thresholds) -> Column:
    """The flag column of a named detector; raises on an unknown name."""
    try:
        factory = DETECTORS[name]
    except KeyError:
        raise ValueError(f"unknown detector {name!r}; known: {sorted(DETECTORS)}") from None
    return factory(**thresholds)


def study_flags() -> dict[str, Column]:
    """Flag columns of the four study detectors, keyed is_<name>."""
    return {f"is_{name}": detector(name) for name in STUDY_DETECTORS}
