"""Tables stored by outpoint link inputs to outputs without a shuffle."""

from __future__ import annotations

import uuid

import pytest

from utxoscope.operators.spends import resolve_inputs
from utxoscope.sources.buckets import OUTPOINTS, store_by_outpoint, with_stored_outpoints
from utxoscope.sources.ledger import read_ledger


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_linking_stored_tables_moves_no_rows(spark, sf0001, no_broadcast):
    ledger, name = read_ledger(spark, sf0001), f"ledger_{uuid.uuid4().hex[:8]}"
    store_by_outpoint(ledger, name, 4)
    try:
        stored = with_stored_outpoints(spark, ledger, name)
        found = resolve_inputs(stored.tx_in, stored.tx_out)
        regular = found.filter("prev_txid not like '000000%'")
        assert "hashpartitioning(prev_txid" in plan(resolve_inputs(ledger.tx_in, ledger.tx_out))
        assert "SortMergeJoin" in plan(regular) and "hashpartitioning(prev_txid#" not in plan(regular).split("BroadcastExchange")[0]
        assert sorted(map(str, found.collect())) == sorted(map(str, resolve_inputs(ledger.tx_in, ledger.tx_out).collect()))
    finally:
        for table in OUTPOINTS:
            spark.sql(f"DROP TABLE {name}_{table}")
