"""Random ledgers: the Spark plan against a plain-Python model of every study rule."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ledger_builder import LedgerBuilder, hex64
from utxoscope.operators.placement import grid_for
from utxoscope.operators.study import tx_detector_flags


def _model(b: LedgerBuilder, length: int = 1008):
    heights = {h: height for h, height, _ in b.blocks}
    lo = min(heights.values())
    out_rows = defaultdict(list)
    for txid, idx, value, address, script in b.tx_out:
        out_rows[txid].append((idx, value, address, script))
    placements = defaultdict(int)
    for txid, block_hash, _ in b.txs:
        if block_hash in heights:
            h = heights[block_hash]
            placements[(h - (h - lo) % length, txid)] += 1
    result = {}
    for (start, txid), m in placements.items():
        resolved = []
        for t, prev, idx, _ in b.tx_in:
            if t == txid:
                resolved += [(prev, a) for (i, _, a, _) in out_rows.get(prev, []) if i == idx]
        outs = out_rows.get(txid, [])
        values = [v for _, v, _, _ in outs]
        k, f = len(resolved), len({p for p, _ in resolved})
        ia = len({a for _, a in resolved if a is not None})
        oa = len({a for _, _, a, _ in outs if a is not None})

        def variation(weight):
            data = values * weight
            if len(data) < 2 or statistics.fmean(data) == 0:
                return math.inf
            return statistics.stdev(data) / statistics.fmean(data)

        carrier = any("OP_RETURN" in s for _, _, _, s in outs)
        swap = (k > 0 and values and not carrier and ia >= 2 and oa >= 2
                and max(values) - min(values) <= 200000 and variation(k) < 0.15)
        join = k > 0 and oa >= 4 and 2 * f >= oa
        shuffle = k > 0 and values and f >= 3 and f == oa and variation(m * k) < 0.0001
        stealth = any((s.startswith("6a26") and len(s) == 70)
                      or (s[:4] in ("2102", "2103") and len(s) == 68) for _, _, _, s in outs)
        result[(start, txid)] = (bool(swap), bool(join), bool(shuffle), stealth)
    return result


tx_shape = st.tuples(
    st.integers(0, 4),                      # inputs
    st.integers(0, 6),                      # outputs
    st.sampled_from([0, 1, 2]),             # value pattern
    st.integers(0, 3),                      # address reuse / NULL pattern
    st.sampled_from(["plain", "text", "stealth", "key"]),
    st.integers(1, 2),                      # placements
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(shapes=st.lists(tx_shape, min_size=5, max_size=40), seed=st.integers(0, 10_000))
def test_flags_match_model(spark, shapes, seed):
    rnd = random.Random(seed)
    b = LedgerBuilder()
    blocks = [b.block(430000 + 700 * i) for i in range(4)]
    earlier = []
    for n, (n_in, n_out, pattern, reuse, kind, places) in enumerate(shapes):
        spends = []
        for i in range(n_in):
            if earlier and rnd.random() < 0.7:
                prev, count = rnd.choice(earlier)
                spends.append((prev, rnd.randrange(count + 1)))   # sometimes an index that does not exist
            else:
                spends.append((b.funder(f"{seed}-{n}-{i}", [rnd.randrange(1, 10**6)]), 0))
        base = rnd.randrange(1, 10**7)
        values = [base if pattern == 0 else base + j * rnd.randrange(0, 3000) if pattern == 1 else rnd.randrange(0, 10**6)
                  for j in range(n_out)]
        addresses = [None if reuse == 3 and j == 0 else f"a{n}-{j if reuse != 2 else j // 2}" for j in range(n_out)]
        script = {"plain": "76a914" + "ee" * 20 + "88ac", "text": "OP_RETURN 1234",
                  "stealth": "6a26" + "1" * 66, "key": "2103" + "2" * 64}[kind]
        scripts = ["76a914" + "ee" * 20 + "88ac"] * n_out
        if n_out:
            scripts[-1] = script
        txid = b.transaction(f"{seed}-{n}", rnd.sample(blocks, places), spends, values, addresses, scripts)
        earlier.append((txid, n_out))
    ledger = b.ledger(spark)
    got = {(r.start_block, r.txid): (r.is_coinswap, r.is_coinjoin, r.is_coinshuffle, r.is_stealth)
           for r in tx_detector_flags(ledger, grid=grid_for(ledger)).collect()}
    assert got == _model(b)
    assert hex64("unused") not in {t for _, t in got}
