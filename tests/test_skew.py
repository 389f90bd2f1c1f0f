"""Hot keys of every kind give the same flags as the plain model, whatever the partitioning."""

from __future__ import annotations

import pytest

from ledger_builder import LedgerBuilder
from test_brute_force import _model
from utxoscope.operators.placement import grid_for
from utxoscope.operators.study import tx_detector_flags


@pytest.fixture(scope="module")
def skewed():
    b = LedgerBuilder()
    h = [b.block(430000 + 300 * i) for i in range(6)]
    # One transaction with very many outputs, most to one hot address.
    funders = [(b.funder(f"hot-{i}", [50_000]), 0) for i in range(6)]
    fanout = b.transaction("fanout", [h[0]], funders, [10_000] * 3000,
                           addresses=["hot-address" if j % 10 else f"cold-{j}" for j in range(3000)])
    # Many spenders of the fan-out's outputs, one of them spent by many copies of the same input row.
    for k in range(200):
        spends = [(fanout, k), (fanout, k + 200), (fanout, k + 400)]
        b.transaction(f"spender-{k}", [h[1 + k % 5]], spends, [9_000, 9_000, 9_000],
                      addresses=[f"s{k}-0", f"s{k}-1", f"s{k}-2"])
    for _ in range(500):
        b.tx_in.append((b.tx_in[-1][0], fanout, 7, ""))
    # Many coinbase transactions: every one spends the same marker outpoint.
    for k in range(300):
        b.transaction(f"coinbase-{k}", [h[k % 6]], [b.coinbase_spend()], [625_000_000])
    return b


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_skewed_ledger_matches_model(spark, skewed, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        ledger = skewed.ledger(spark)
        got = {(r.start_block, r.txid): (r.is_coinswap, r.is_coinjoin, r.is_coinshuffle, r.is_stealth)
               for r in tx_detector_flags(ledger, grid=grid_for(ledger)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == _model(skewed)
    # The fan-out itself and the 20 spenders whose three inputs all have cold addresses.
    assert sum(flags[0] for flags in got.values()) == 21
