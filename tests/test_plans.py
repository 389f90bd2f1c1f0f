"""Physical plan checks: no Python in the hot path, no pair explosion, pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from utxoscope.operators import swap_pairing
from utxoscope.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["adoption_study", "coinjoin_series", "period_length_sweep",
                                  "unresolved_inputs_by_period", "multisig_series", "event_impact",
                                  "coinswap_documented"])
def test_no_python_or_pair_joins(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_period_stats_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.period_stats(spark, sf0001))
    assert "ReadSchema: struct<txid:string,block_hash:string>" in plan
    assert "lock_time" not in plan


def test_coinjoin_does_not_read_scripts_or_values(spark, sf0001):
    plan = _plan(jobs.coinjoin_series(spark, sf0001))
    tx_out_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "output_index" in line]
    assert tx_out_schemas and all("script_pubkey" not in line for line in tx_out_schemas)


def test_coinbase_inputs_stay_out_of_the_outpoint_shuffle(spark, sf0001):
    plan = _plan(jobs.resolve_inputs(spark, sf0001))
    assert "0000000000000000000000000000000000000000000000000000000000000000" in plan


def test_swap_pairing_searches_through_keyed_joins(spark, sf001, monkeypatch):
    plans, store = [], swap_pairing.checkpointed

    def watched(df):
        plans.append(_plan(df))
        return store(df)

    monkeypatch.setattr(swap_pairing, "checkpointed", watched)
    assert jobs.coinswap_documented(spark, sf001).count()
    assert len(plans) >= 4
    assert not [word for plan in plans for word in FORBIDDEN if word in plan]
