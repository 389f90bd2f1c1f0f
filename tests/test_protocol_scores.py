"""Learned protocol scores against the detectors, on labels that the scoring forest has not seen."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from utxoscope.operators.placement import grid_for
from utxoscope.operators.protocol_scores import PROTOCOLS, protocol_scores
from utxoscope.plans import jobs
from utxoscope.sources.ledger import read_ledger


def test_scores_beat_the_detectors_and_ignore_the_own_label(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    found = {r.txid: r for r in jobs.protocol_scores(spark, path).collect()}
    assert all(abs(sum(r[f"p_{p}"] for p in PROTOCOLS) - 1) < 1e-6 for r in found.values())
    assert all(r[f"p_{r.protocol}"] == max(r[2:]) for r in found.values())
    flags = jobs.tx_detector_flags(spark, path).groupBy("txid").agg(*[F.bool_or(f"is_{p}").alias(p) for p in PROTOCOLS[:4]])
    labels = spark.read.parquet(f"{path}/tx_labels.parquet").filter(F.col("protocol").isin(*PROTOCOLS))
    rows = labels.join(flags, "txid").collect()
    by_flags = sum(not any(r[p] for p in PROTOCOLS[:4]) if r.protocol == "none" else r[r.protocol] for r in rows)
    assert len(found) == flags.count() and len(rows) > 500
    assert sum(found[r.txid].protocol == r.protocol for r in rows) >= by_flags


def test_few_or_no_labels(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    labels = spark.read.parquet(f"{sf0001}/tx_labels.parquet")
    score = lambda labels: {r.txid: tuple(r) for r in protocol_scores(ledger, labels, grid_for(ledger)).collect()}
    assert {r[2:] for r in score(labels.limit(0)).values()} == {(0.2,) * 5}
    before = score(labels)
    txid = min(r.txid for r in labels.filter("protocol = 'coinjoin'").collect() if r.txid in before)
    changed = labels.withColumn("protocol", F.when(F.col("txid") == txid, "stealth").otherwise(F.col("protocol")))
    assert score(changed)[txid] == before[txid]
