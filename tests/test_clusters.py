"""Owners, anonymity of CoinJoins and distance from them, against a plain walk over the ledger tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledger_builder import LedgerBuilder
from utxoscope.operators import clusters
from utxoscope.operators.placement import grid_for
from utxoscope.plans import jobs


class PlainLedger:
    """Distinct rows of the tables in Python, and which transactions the detectors flag."""

    def __init__(self, outputs: list[dict], inputs: list[dict], flags: list) -> None:
        self.out = {(r["txid"], r["output_index"]): (r["value"], r["address"]) for r in outputs}
        self.spends = {(r["prev_txid"], r["prev_index"], r["txid"]) for r in inputs}
        self.mixes = {r.txid for r in flags if r.is_coinjoin}
        self.mixing = self.mixes | {r.txid for r in flags if r.is_coinshuffle}
        spent = defaultdict(set)
        for txid, index, spender in self.spends:
            if (txid, index) in self.out and self.out[txid, index][1] is not None:
                spent[spender].add(self.out[txid, index][1])
        self.spent = spent

    def owners(self) -> dict[str, str]:
        parent = {a: a for _, a in self.out.values() if a is not None}

        def find(x: str) -> str:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for txid, addresses in self.spent.items():
            if txid not in self.mixing:
                roots = sorted({find(a) for a in addresses})
                for root in roots:
                    parent[root] = roots[0]
        return {a: find(a) for a in parent}

    def anonymity(self) -> set[tuple]:
        owner, groups = self.owners(), defaultdict(list)
        for (txid, index), (value, address) in self.out.items():
            if txid in self.mixes and value > 0:
                groups[txid, value].append(owner.get(address, index))
        return {(txid, value, len(own), len(set(own)), sum(o in {owner[a] for a in self.spent[txid]} for o in own))
                for (txid, value), own in groups.items() if len(own) > 1}

    def distances(self) -> set[tuple]:
        moves = defaultdict(set)
        for txid, index, spender in self.spends:
            if (txid, index) in self.out:
                moves[txid].add(spender)
        hops, frontier = {m: 0 for m in self.mixes}, set(self.mixes)
        while frontier:
            frontier = {s for t in frontier for s in moves[t]} - hops.keys()
            hops |= {t: max(hops.values()) + 1 for t in frontier}
        named = {(txid, index) for txid, index, _ in self.spends}
        resting = defaultdict(int)
        for point, (value, _) in self.out.items():
            resting[point[0]] += value * (point not in named)
        return {(t, n, resting[t]) for t, n in hops.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_a_plain_walk(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such copy of the tables")
    plain = PlainLedger(*(pq.read_table(f"{path}/{t}.parquet").to_pylist() for t in ("tx_out", "tx_in")), jobs.tx_detector_flags(spark, path).collect())
    owner = plain.owners()
    sizes = defaultdict(int)
    for root in owner.values():
        sizes[root] += 1
    assert {tuple(r) for r in jobs.address_clusters(spark, path).collect()} == {(a, root, sizes[root]) for a, root in owner.items()}
    assert {tuple(r) for r in jobs.coinjoin_anonymity(spark, path).collect()} == plain.anonymity()
    assert {tuple(r) for r in jobs.mixed_coin_distance(spark, path).collect()} == plain.distances()


def test_long_chains_and_a_hub(spark):
    edges = [(f"c{k:04}", f"c{k + 1:04}") for k in range(2000)] + [("hub", f"x{k}") for k in range(3000)] + [("p", "q"), ("q", "p"), ("s", "s")]
    random.Random(3).shuffle(edges)
    found = {r.node: r.root for r in clusters.connected_components(spark.createDataFrame(edges, "a string, b string").repartition(8)).collect()}
    assert found == {**{f"c{k:04}": "c0000" for k in range(1, 2001)}, **{f"x{k}": "hub" for k in range(3000)}, "q": "p"}


def test_chain_starts_match_a_walk(spark):
    """Made up: chains of several lengths, some joined, one hanging from a circle."""
    edges = [(f"a{k}", f"a{k + 1}") for k in range(900)] + [("b0", "b1"), ("b1", "b2"), ("a5", "b2"), ("b2", "b3"), ("b2", "b4")]
    edges += [("o1", "o2"), ("o2", "o1"), ("o1", "o3"), ("o3", "o4")]
    found = {r.txid: (r.start, r.spends) for r in clusters.chain_starts(spark.createDataFrame(edges, "txid string, spender string")).collect()}
    assert found == {**{f"a{k}": ("a0", k) for k in range(1, 901)}, "b1": ("b0", 1), "b3": ("b2", 1), "b4": ("b2", 1)}


def test_coins_far_from_a_mix_and_in_a_circle(spark):
    b = LedgerBuilder()
    block = b.block(430000)
    mix = last = b.standard("mix", [block], 4, [10, 10, 10, 10])
    for k in range(40):
        last = b.transaction(f"t{k}", [block], [(last, 0)], [10 - k % 3, 1])
    # Made up: two transactions that spend each other's outputs, next to the trail and apart from it.
    one = b.transaction("one", [], [(last, 0)], [5])
    two = b.transaction("two", [], [(one, 0)], [5, 7])
    b.tx_in.append((one, two, 0, ""))
    far = b.transaction("far", [], [], [1])
    b.tx_in += [(far, far, 0, "")]
    # Reached by a long way and by a short one that joins it late.
    late = b.transaction("late", [], [(mix, 1), (last, 1)], [3])
    ledger = b.ledger(spark)
    found = {r.txid: (r.hops, r.unspent_value) for r in clusters.mixed_coin_distance(ledger, grid_for(ledger)).collect()}
    assert len(found) == 44 and found[late] == (1, 3) and far not in found
    assert (found[mix], found[last], found[one], found[two]) == ((0, 20), (40, 0), (41, 0), (42, 7))
