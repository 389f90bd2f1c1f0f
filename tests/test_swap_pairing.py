"""The written CoinSwap criterion against brute-force pair checks.

Ledgers here are built row by row; every hash, key and script is made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from ledger_builder import LedgerBuilder, hex64
from utxoscope.operators import swap_pairing
from utxoscope.operators.swap_pairing import swap_matches
from utxoscope.sources.ledger import COINBASE_PREV_TXID

MULTISIG = re.compile(r"52(?:210[23][0-9a-f]{64}){2}52ae")


def multisig_script(label: str) -> str:
    """A made-up bare 2-of-2 multisig locking script."""
    return "52" + "2102" + hex64(f"k1:{label}") + "2103" + hex64(f"k2:{label}") + "52ae"


DATA_SCRIPT = "6a" + "00" * 20


def brute_force_matches(b: LedgerBuilder, max_gap: int) -> set[str]:
    heights = {h: height for h, height, _ in b.blocks}
    placed = {}
    for txid, block_hash, _ in b.txs:
        if block_hash in heights:
            placed.setdefault(txid, set()).add(heights[block_hash])
    carriers = {txid for txid, _, _, _, script in b.tx_out if script.startswith("6a")}
    marked = {(txid, idx) for txid, idx, _, _, script in b.tx_out if MULTISIG.fullmatch(script)}
    marked |= {(prev, idx) for _, prev, idx, sig in b.tx_in if re.search(MULTISIG.pattern + "$", sig)}
    values = {(txid, idx): value for txid, idx, value, _, _ in b.tx_out}
    swap = [(txid, idx, h, values[(txid, idx)]) for (txid, idx) in marked
            if (txid, idx) in values and values[(txid, idx)] > 0 and txid not in carriers
            for h in placed.get(txid, ())]
    links = {(t, p) for t, p, _, _ in b.tx_in if p != COINBASE_PREV_TXID}
    links |= {(p, t) for t, p in set(links)}
    funders: dict[str, set[str]] = {}
    for t, p, _, _ in b.tx_in:
        if p != COINBASE_PREV_TXID:
            funders.setdefault(t, set()).add(p)
    found = set()
    for t1, _, h1, v1 in swap:
        for t2, _, h2, v2 in swap:
            if (t1 != t2 and abs(h1 - h2) <= max_gap and 100 * abs(v1 - v2) < 15 * max(v1, v2)
                    and (t1, t2) not in links and not funders.get(t1, set()) & funders.get(t2, set())):
                found.add(t1)
    return found


def test_hand_built_cases(spark):
    b = LedgerBuilder()
    blk = {h: b.block(h) for h in (100, 105, 110, 111, 121)}
    ms = multisig_script
    # 100 vs 86 is within 15 percent of 100; 100 vs 85 is exactly at it and does not pair.
    a = b.standard("a", [blk[100]], 1, [100], scripts=[ms("a")])
    edge = b.standard("edge", [blk[100]], 1, [85], scripts=[ms("edge")])
    c = b.standard("c", [blk[110]], 1, [86], scripts=[ms("c")])
    # Same value 11 heights from c (121 - 110) is out of reach; 10 heights (111 vs 121) is in.
    far = b.standard("far", [blk[121]], 1, [86], scripts=[ms("far")])
    near = b.standard("near", [blk[111]], 1, [90], scripts=[ms("near")])
    # d spends an output of a: linked, so they never pair with each other.
    d = b.transaction("d", [blk[105]], [(a, 0)], [100], scripts=[ms("d")])
    # A data carrier removes e entirely; two outputs of f never pair with each other.
    e = b.standard("e", [blk[105]], 1, [100, 0], scripts=[ms("e"), DATA_SCRIPT])
    f = b.standard("f", [blk[121]], 1, [5000, 5000], scripts=[ms("f1"), ms("f2")])
    # g is placed twice; its second placement meets h.
    g = b.standard("g", [blk[100], blk[121]], 1, [7000], scripts=[ms("g")])
    h = b.standard("h", [blk[121]], 1, [7100], scripts=[ms("h")])
    # x and y would pair only with each other, but y spends x.
    x = b.standard("x", [blk[105]], 1, [30000], scripts=[ms("x")])
    y = b.transaction("y", [blk[105]], [(x, 0)], [31000], scripts=[ms("y")])
    ledger = b.ledger(spark)
    got = {r.txid for r in swap_matches(ledger, max_gap=10).collect()}
    expected = brute_force_matches(b, 10)
    assert got == expected
    assert {g, h, far, near} <= got
    assert not {e, f, x, y} & got
    # edge (85) misses a and d (100) by the strict bound but pairs with c (86); d pairs with c.
    assert {edge, d, a, c} <= got


def test_random_ledgers_equal_brute_force(spark):
    rng = random.Random(11)
    b = LedgerBuilder()
    blocks = [b.block(h) for h in range(200, 260, 3)]
    txids = []
    for i in range(120):
        n_out = rng.choice([1, 1, 2, 3])
        values = [rng.choice([1000, 1100, 1150, 1200, 1500, 850, 0]) for _ in range(n_out)]
        scripts = [multisig_script(f"{i}-{j}") if rng.random() < 0.7 else
                   (DATA_SCRIPT if rng.random() < 0.1 else "76a914" + "cd" * 20 + "88ac") for j in range(n_out)]
        spends = [(rng.choice(txids), 0)] if txids and rng.random() < 0.4 else []
        spends += [(b.funder(f"r{i}", [100000]), 0)] if rng.random() < 0.5 else [(COINBASE_PREV_TXID, 4294967295)]
        where = [rng.choice(blocks)] if rng.random() < 0.9 else [rng.choice(blocks), rng.choice(blocks)]
        txids.append(b.transaction(f"r{i}", where, spends, values, scripts=scripts))
    ledger = b.ledger(spark)
    for gap in (0, 4, 10):
        got = {r.txid for r in swap_matches(ledger, max_gap=gap).collect()}
        assert got == brute_force_matches(b, gap), gap


@pytest.mark.parametrize("slices", [2, 8])
def test_hub_transaction_and_hot_height_equal_brute_force(spark, slices):
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    try:
        b = LedgerBuilder()
        hot = b.block(500)
        other = b.block(505)
        # One hub creates 30 equal 2-of-2 outputs at the hot height; each is spent by its own
        # transaction with one 2-of-2 output of the same value, so most candidates are linked.
        hub = b.standard("hub", [hot], 1, [40000] * 30, scripts=[multisig_script(f"hub-{i}") for i in range(30)])
        for i in range(30):
            b.transaction(f"spend-{i}", [hot if i % 3 else other], [(hub, i)], [40000 + i],
                          scripts=[multisig_script(f"spend-{i}")])
        # A lone transaction linked to nothing pairs with everything at its height.
        lone = b.standard("lone", [other], 1, [41000], scripts=[multisig_script("lone")])
        ledger = b.ledger(spark)
        got = {r.txid for r in swap_matches(ledger, max_gap=10).collect()}
        assert got == brute_force_matches(b, 10)
        assert lone in got and hub in got
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("first_round", [1, 8])
def test_busy_funder_equals_brute_force(spark, monkeypatch, first_round):
    """Most 2-of-2 outputs of a height come from spenders of one funder; some of these have a second one."""
    monkeypatch.setattr(swap_pairing, "FIRST_ROUND", first_round)
    monkeypatch.setattr(swap_pairing, "GROWTH", 3)
    b = LedgerBuilder()
    hot, far = b.block(500), b.block(600)
    busy, second = b.funder("busy", [100000] * 80), b.funder("second", [100000] * 20)
    for i in range(60):
        spends = [(busy, i)] + ([(second, i)] if i % 4 == 0 else [])
        b.transaction(f"s{i}", [hot], spends, [40000 + i], scripts=[multisig_script(f"s{i}")])
    # These share only the second funder, so they pair with spenders of the busy one alone.
    for i in range(60, 63):
        b.transaction(f"s{i}", [hot], [(second, i - 45)], [40000], scripts=[multisig_script(f"s{i}")])
    # Alone with relatives: no partner at all.
    for i in range(60, 80):
        b.transaction(f"r{i}", [far], [(busy, i)], [40000], scripts=[multisig_script(f"r{i}")])
    got = {r.txid for r in swap_matches(b.ledger(spark), max_gap=10).collect()}
    assert got == brute_force_matches(b, 10)
    assert len(got) == 48


def test_no_swap_outputs(spark):
    b = LedgerBuilder()
    b.standard("a", [b.block(100)], 1, [100])
    assert swap_matches(b.ledger(spark)).count() == 0
