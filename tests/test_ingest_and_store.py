"""Ingest round trips (both column spellings, CSV dumps, quarantine) and the stored feature table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledger_builder import hex64
from utxoscope.operators.features import TABLE_COLUMNS, transaction_features, write_tx_features
from utxoscope.operators.placement import grid_for
from utxoscope.sources.ingest import ingest_ledger, ledger_ingest_counts
from utxoscope.sources.ledger import read_ledger

GOOD = hex64("good")
BLOCK = hex64("block")


def _write_csv(rows: list[str], path: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(rows) + "\n")


@pytest.fixture(scope="module")
def raw_csv_dir():
    # Made-up parser dumps in the alternative spelling, with deliberately broken rows.
    root = tempfile.mkdtemp(prefix="utxoscope-raw-")
    _write_csv(["block_hash,height,nTime", f"{BLOCK},430000,1474000000", "xyz,430001,1474000600",
                f"{hex64('neg')},-1,1474000000"], os.path.join(root, "blocks.csv"))
    _write_csv(["txid,hashBlock,lockTime", f"{GOOD},{BLOCK},0", f"{GOOD},{BLOCK},0", f"{GOOD},{BLOCK},zero"],
               os.path.join(root, "txs.csv"))
    _write_csv(["txid,hashPrevOut,indexPrevOut,scriptSig", f"{GOOD},{'0' * 64},4294967295,",
                f"{GOOD},{hex64('p')},-2,00", f"{GOOD},{hex64('p')},1,zz"], os.path.join(root, "tx_in.csv"))
    _write_csv(["txid,indexOut,tValue,address,scriptPubKey", f"{GOOD},0,5000,,6a0100",
                f"{GOOD},1,7000,addr,OP_RETURN 00", f"{GOOD},2,7000,addr,76A914", f"{GOOD},3,-5,addr,76a9"],
               os.path.join(root, "tx_out.csv"))
    return root


def test_csv_ingest_counts_and_outputs(spark, raw_csv_dir):
    out = tempfile.mkdtemp(prefix="utxoscope-clean-")
    quarantine = tempfile.mkdtemp(prefix="utxoscope-quarantine-")
    counts = {r.table_name: (r.rows_read, r.rows_kept, r.rows_rejected)
              for r in ingest_ledger(spark, raw_csv_dir, out, quarantine, fmt="csv").collect()}
    assert counts == {"blocks": (3, 1, 2), "txs": (3, 1, 1), "tx_in": (3, 1, 2), "tx_out": (4, 3, 1)}
    ledger = read_ledger(spark, out, with_events=False)
    assert ledger.tx_out.filter(F.col("output_index") == 0).first().address is None
    assert ledger.tx_in.first().script_sig in ("", None)
    reasons = {r.reason for r in spark.read.parquet(os.path.join(quarantine, "tx_out")).collect()}
    assert reasons == {"negative value"}
    assert spark.read.parquet(os.path.join(quarantine, "blocks")).count() == 2


def test_missing_column_is_refused(spark):
    root = tempfile.mkdtemp(prefix="utxoscope-raw-")
    _write_csv(["txid,output_index,value,address", f"{GOOD},0,1,a"], os.path.join(root, "tx_out.csv"))
    for table, header in (("blocks", "block_hash,height,block_time"), ("txs", "txid,block_hash,lock_time"),
                          ("tx_in", "txid,prev_txid,prev_index,script_sig")):
        _write_csv([header], os.path.join(root, f"{table}.csv"))
    with pytest.raises(ValueError, match="script_pubkey"):
        ledger_ingest_counts(spark, root, fmt="csv").collect()


def test_feature_table_is_stored_by_height_bucket(spark, sf001):
    ledger = read_ledger(spark, sf001, with_events=False)
    feats = transaction_features(ledger, grid_for(ledger))
    path = os.path.join(tempfile.mkdtemp(prefix="utxoscope-features-"), "tx_features")
    write_tx_features(feats, path)
    buckets = sorted(d for d in os.listdir(path) if d.startswith("height_bucket="))
    assert len(buckets) > 1
    stored = spark.read.parquet(path)
    assert stored.filter(F.col("height_bucket") == int(buckets[0].split("=")[1])).count() > 0
    assert sorted(map(tuple, stored.select(*TABLE_COLUMNS).collect())) == sorted(
        map(tuple, feats.select(*TABLE_COLUMNS).collect()))
