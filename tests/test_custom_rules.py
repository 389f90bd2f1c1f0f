"""Caller-supplied rules and tuning rounds, checked against the built-in detectors and a plain model."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledger_builder import LedgerBuilder
from utxoscope.operators import detectors as det
from utxoscope.operators.custom import custom_detector, custom_period_metric
from utxoscope.operators.features import transaction_features
from utxoscope.operators.placement import grid_for
from utxoscope.operators.study import detector_series
from utxoscope.operators.tuning import inspected, stealth_rounds, tune_detectors, tuning_rounds
from utxoscope.plans import jobs
from utxoscope.sources.ledger import read_ledger

SERIES = ["start_block", "end_block", "heuristic_count", "total_transactions", "avg_per_block",
          "avg_tx_per_block", "normalized_ratio"]


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return read_ledger(spark, sf001)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SERIES).collect())


def test_column_rule_equals_builtin(ledger):
    got = custom_detector(ledger, "mine", det.coinjoin())
    assert _rows(got) == _rows(detector_series(ledger, "coinjoin"))
    assert {r.detector for r in got.select("detector").distinct().collect()} == {"mine"}


def test_txid_query_equals_builtin(spark, ledger):
    feats = transaction_features(ledger, grid_for(ledger))
    txids = feats.filter(det.coinjoin()).select("txid")
    assert _rows(custom_detector(ledger, "mine", txids)) == _rows(detector_series(ledger, "coinjoin"))


def test_sql_rule(spark, ledger):
    sql = "SELECT DISTINCT txid FROM tx_out WHERE script_pubkey LIKE '6a%' OR script_pubkey LIKE '%OP_RETURN%'"
    assert _rows(custom_detector(ledger, "carriers", sql)) == _rows(detector_series(ledger, "data_carrier"))


def test_period_metric_against_model(spark):
    b = LedgerBuilder()
    h0, h1, h2 = b.block(430000), b.block(430001), b.block(431100)
    b.transaction("a", [h0, h1], [], [5, 7])        # twice in one period: counted once
    b.transaction("b", [h1, h2], [], [100])         # in two periods: counted in each
    b.transaction("c", [h2], [], [])                # no outputs
    ledger = b.ledger(spark)
    got = {r.start_block: r for r in custom_period_metric(ledger, "value", ledger.tx_out, F.sum("value")).collect()}
    model = defaultdict(int)
    model[430000] = 12 + 100
    model[431008] = 100
    assert {k: r.metric for k, r in got.items()} == {k: float(v) for k, v in model.items()}
    assert got[431008].total_transactions == 2
    assert got[430000].metric_per_block == 112 / 1008


def test_tuning_rounds_bookkeeping(ledger):
    rows = tuning_rounds(transaction_features(ledger, grid_for(ledger)), stealth_rounds()).collect()
    assert [r.round for r in rows] == [1, 2, 3]
    for prev, cur in zip(rows, rows[1:]):
        assert cur.carried + cur.added == cur.matches
        assert cur.carried + cur.dropped == prev.matches
    assert rows[-1].matches == sum(r.heuristic_count for r in detector_series(ledger, "stealth").collect())


def test_stealth_rounds_count_the_whole_ledger_and_score_inspected(spark, sf001, ledger):
    features = transaction_features(ledger, grid_for(ledger))
    rows = jobs.stealth_rule_rounds(spark, sf001).collect()
    counts = ["matches", "carried", "added", "dropped"]
    assert [[r[c] for c in counts] for r in rows] == [[r[c] for c in counts] for r in tuning_rounds(features, stealth_rounds()).collect()]
    sample = inspected(features, spark.read.parquet(f"{sf001}/tx_labels.parquet"))
    scored = tuning_rounds(sample, stealth_rounds(), F.col("protocol") == "stealth").collect()
    assert [(r.precision, r.recall) for r in rows] == [(r.precision, r.recall) for r in scored]


def test_tuning_finds_the_threshold_that_labels_imply(spark):
    """Made-up labels: transactions with six or more output addresses are CoinJoins."""
    b = LedgerBuilder()
    block = b.block(430000)
    labels = [(b.standard(f"t{n}", [block], n, [1000 * (i + 1) for i in range(n)]), "coinjoin" if n >= 6 else "none")
              for n in range(3, 10)]
    labels += [(b.standard("unclear", [block], 5, [7] * 5), None), ("elsewhere", "coinjoin")]
    ledger = b.ledger(spark)
    table = spark.createDataFrame(labels, "txid string, protocol string")
    rows = tune_detectors(transaction_features(ledger, grid_for(ledger)), table, {"coinjoin": {"min_outputs": (2, 4, 6, 8)}}).collect()
    first = rows[0]
    assert (first.setting, first.matches, first.precision, first.recall) == ("defaults", 6, 4 / 6, 1.0)
    assert {(r.setting, r.precision, r.recall) for r in rows if r.best and r.round} == {("min_outputs=6", 1.0, 1.0)}


def test_query_rules_leave_own_views_alone(spark):
    b = LedgerBuilder()
    txid = b.transaction("a", [b.block(430000)], [], [5])
    spark.range(3).createOrReplaceTempView("txs")
    spark.catalog.dropTempView("tx_out")
    rows = custom_detector(b.ledger(spark), "any", "SELECT txid FROM txs JOIN tx_out USING (txid)").collect()
    assert [r.heuristic_count for r in rows] == [1] and txid
    assert spark.table("txs").count() == 3
    assert "tx_out" not in {t.name for t in spark.catalog.listTables()}
    spark.catalog.dropTempView("txs")
