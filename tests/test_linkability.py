"""Splits of CoinJoins by amount, against trying every pair of subsets. All amounts are made up."""

from __future__ import annotations

import random

from ledger_builder import LedgerBuilder, hex64
from utxoscope.operators.linkability import balanced_splits, coinjoin_linkability
from utxoscope.operators.placement import grid_for


def tried(paid: list[int], taken: list[int]) -> tuple[int, list[tuple[int, int]]]:
    fee = sum(paid) - sum(taken)
    total = lambda values, subset: sum(v for k, v in enumerate(values) if subset >> k & 1)
    splits = [(a, b) for a in range(1 << len(paid)) for b in range(1, (1 << len(taken)) - 1) if 0 <= total(paid, a) - total(taken, b) <= fee]
    whole = [(i, k) for i in range(len(paid)) for k in range(len(taken)) if all(a >> i & 1 == b >> k & 1 for a, b in splits)]
    return len(splits) // 2, whole


def test_splits_are_those_of_trying_all():
    rng = random.Random(3)
    for _ in range(600):
        taken = [rng.choice([5, 5, 7, rng.randrange(1, 40)]) for _ in range(rng.randrange(6))]
        paid = [rng.choice([5, 7, rng.randrange(1, 40)]) for _ in range(rng.randrange(1, 6))]
        paid[-1] += max(0, sum(taken) - sum(paid)) + rng.choice([0, 0, 1, 3])
        assert balanced_splits(paid, taken) == tried(paid, taken), (paid, taken)


def test_change_betrays_its_owner(spark):
    b = LedgerBuilder()
    block = b.block(430000)

    def mix(name: str, paid: list[int], taken: list[int], more: tuple = ()) -> str:
        return b.transaction(name, [block], [(b.funder(f"{name}{k}", [v]), 0) for k, v in enumerate(paid)] + list(more), taken)

    # Each takes 100 and change.
    equal = mix("equal", [130, 170], [100, 100, 30, 70])
    # The last output has no value.
    alone = mix("alone", [50, 51, 3], [26, 26, 26, 26, 0])
    unknown = mix("unknown", [50, 50], [20] * 4, ((hex64("never seen"), 0),))
    overspent = mix("overspent", [50, 50], [30] * 4)
    large = mix("large", [10] * 17, [10] * 17)
    b.standard("plain", [block], 1, [1])
    b.tx_in, b.tx_out = b.tx_in * 2, b.tx_out * 2
    ledger = b.ledger(spark)
    found = {r.txid: r for r in coinjoin_linkability(ledger, grid_for(ledger)).collect()}
    assert {t: r.verdict for t, r in found.items()} == {
        equal: "decided", alone: "decided", unknown: "unknown input", overspent: "overspent", large: "large"}
    # Either of the equal outputs may be anyone's, but the change goes with who paid in.
    assert (found[equal].inputs, found[equal].outputs, found[equal].splits) == (2, 4, 2)
    assert {(x.prev_txid, x.prev_index, x.output_index) for x in found[equal].links} == {(hex64("funder:equal0"), 0, 2), (hex64("funder:equal1"), 0, 3)}
    assert (found[alone].splits, len(found[alone].links)) == (0, 12)
    assert found[large].splits is None and found[large].links is None
