"""Coin age, what becomes of mixed coins, and series without matches that only embed data."""

from __future__ import annotations

from ledger_builder import LedgerBuilder
from utxoscope.operators.coins import INSCRIPTION, corrected_adoption, postmix_spending, spent_coin_age
from utxoscope.operators.placement import grid_for


def test_each_match_falls_in_one_class(spark):
    b = LedgerBuilder()
    block = b.block(430000)
    data = ["76a914", "76a914", "76a914", "6a01"]
    names = {n: b.standard(n, [block], 4, [1, 2, 3, 4], scripts=data if n in ("data", "both") else None)
             for n in ("plain", "data", "inscribed", "both")}
    # Made-up scripts; the inscriptions are repeated.
    witnesses = spark.createDataFrame(
        [(names[n], f"20ab{INSCRIPTION}51") for n in ("inscribed", "both") * 2] + [(names["plain"], "5121")],
        "txid string, witness_script string")
    ledger = b.ledger(spark)
    rows = {r.detector: r for r in corrected_adoption(ledger, witnesses, grid_for(ledger)).collect()}
    joins = rows["coinjoin_optimized"]
    assert (joins.heuristic_count, joins.inscriptions, joins.data_outputs, joins.corrected_count) == (4, 2, 1, 1)
    assert joins.corrected_ratio == 0.25
    assert len(rows) == 4 and rows["stealthaddress_optimized"].heuristic_count == 0


def test_fate_of_mixed_outputs(spark):
    b = LedgerBuilder()
    first, second = b.block(430000), b.block(431500)
    mix = b.standard("mix", [first], 4, [10] * 7)
    other = b.transaction("other", [second], [(mix, 0)] + [(b.funder(f"f{k}", [9]), 0) for k in range(3)], [5] * 4)
    b.transaction("merge", [], [(mix, 1), (mix, 2)], [20])
    b.transaction("single", [second], [(mix, 3), (other, 0)], [15])
    # Repeated rows of one spend are one spend; an input that merges and remixes counts as remixed.
    b.transaction("again", [second], [(mix, 4), (mix, 4)], [10])
    b.transaction("remix", [second], [(mix, 5), (other, 1)] + [(b.funder(f"g{k}", [9]), 0) for k in range(2)], [3] * 4)
    b.standard("plain", [first], 1, [1])
    ledger = b.ledger(spark)
    found = {r.start_block: tuple(r)[1:] for r in postmix_spending(ledger, grid_for(ledger)).collect()}
    # Of the first mix: 0 and 5 remixed, 1 and 2 merged, 3 and 4 alone, 6 unspent.
    assert found == {430000: (1, 7, 2, 2, 2, 1), 431008: (2, 8, 1, 0, 1, 6)}


def test_age_of_spent_coins(spark):
    b = LedgerBuilder()
    blocks = [b.block(h) for h in (430000, 430010, 430100, 431100)]
    old = b.standard("old", [blocks[0], blocks[2]], 1, [5] * 6)
    new = b.standard("new", [blocks[2]], 1, [5] * 3)
    b.transaction("a", [blocks[1]], [(old, 0), (old, 0), b.coinbase_spend()], [9])
    b.transaction("b", [blocks[2]], [(old, 1), (new, 0)], [9])
    b.transaction("early", [blocks[1]], [(new, 1)], [9])
    b.transaction("unplaced", [], [(old, 2)], [9])
    more = [b.standard(f"m{k}", [blocks[1]], 1, [3]) for k in range(3)]
    b.transaction("mix", [blocks[3]], [(old, 3), *((m, 0) for m in more)], [1] * 4)
    ledger = b.ledger(spark)
    found = {(r.start_block, r.is_coinjoin): (r.inputs, r.median_age, r.max_age) for r in spent_coin_age(ledger, grid_for(ledger)).collect()}
    # Ages 10, 100, 0 and -90; the mix spends coins of 1100 and three times 1090 blocks.
    assert found == {(430000, False): (4, 5.0, 100), (431008, True): (4, 1090.0, 1100)}


def test_coin_age_moves_inputs_and_outputs_once(spark):
    b = LedgerBuilder()
    first, second = b.block(430000), b.block(430010)
    old = b.standard("old", [first], 1, [5] * 3)
    b.transaction("a", [second], [(old, 0), (old, 1), b.coinbase_spend()], [9])
    # Made up: rows without ids, an id in upper case and one that is not hex digits; repeated outputs and placements.
    b.tx_in += [(None, old, 2, ""), (old, None, 0, ""), ("odd id", old.upper(), 0, "")]
    b.tx_out += [(None, 0, 1, None, ""), (old.upper(), 0, 1, None, ""), *b.tx_out[:2]]
    b.txs += [(None, first, 0), (old.upper(), first, 0), ("odd id", second, 0), *b.txs[:2]]
    ledger, name = b.ledger(spark), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        ages = spent_coin_age(ledger, grid_for(ledger))
        assert [tuple(r) for r in ages.collect()] == [(430000, False, 3, 10.0, 10)]
        plan = ages._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(name, before)
    # By outpoint: once the inputs and once the outputs, which the search for CoinJoins uses again.
    moved = [line for line in plan.splitlines() if "hashpartitioning(prev_txid" in line]
    assert len([m for m in moved if "ReusedExchange" not in m]) == 2 and len(moved) == 4
