"""Short keys stand for the same texts, and work that shuffles the ledger does so once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledger_builder import LedgerBuilder
from utxoscope.operators import clusters, features
from utxoscope.operators.placement import grid_for
from utxoscope.operators.spends import is_coinbase
from utxoscope.sources.compact import packed, unpacked
from utxoscope.sources.ledger import COINBASE_PREV_INDEX, COINBASE_PREV_TXID


def test_packed_texts_come_back_and_stay_different(spark):
    # Made up: hex in both cases, of odd length, empty, and texts that look like packed ones.
    texts = ["ab" * 32, "AB" * 32, "abc", "0abc", "", "zz", "\0", "\0ab", "\1zz", "é", None, COINBASE_PREV_TXID]
    rows = (spark.createDataFrame([(t,) for t in texts], "text string").withColumn("short", packed(F.col("text")))
            .select("text", "short", unpacked(F.col("short")).alias("back"), is_coinbase(F.col("short"), F.lit(COINBASE_PREV_INDEX)).alias("marker")).collect())
    assert [r.back for r in rows] == texts and len({r.short and bytes(r.short) for r in rows}) == len(texts)
    assert len(rows[0].short) == 33 and [r.text for r in rows if r.marker] == [COINBASE_PREV_TXID]


@pytest.fixture(scope="module")
def mixed_ledger(spark):
    b = LedgerBuilder()
    mix = b.standard("mix", [b.block(430000)], 4, [10, 10, 10, 10])
    b.transaction("on", [], [(mix, 0), (mix, 1)], [20])
    return b.ledger(spark)


@pytest.mark.parametrize("name", ["coinjoin_anonymity", "address_clusters"])
def test_inputs_are_resolved_once(mixed_ledger, monkeypatch, name):
    calls, resolve = [], clusters.resolve_inputs

    def counted(*args, **kwargs):
        calls.append(args)
        return resolve(*args, **kwargs)

    for module in (clusters, features):
        monkeypatch.setattr(module, "resolve_inputs", counted)
    assert getattr(clusters, name)(mixed_ledger, grid_for(mixed_ledger)).count() and len(calls) == 1


def test_rounds_over_moves_shuffle_numbers(mixed_ledger, monkeypatch):
    kinds, starts = [], clusters.chain_starts

    def watched(edges):
        kinds.append(edges.dtypes)
        return starts(edges)

    monkeypatch.setattr(clusters, "chain_starts", watched)
    assert clusters.mixed_coin_distance(mixed_ledger, grid_for(mixed_ledger)).count() == 2
    assert kinds == [[("txid", "bigint"), ("spender", "bigint")]]
