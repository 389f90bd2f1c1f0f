"""Streams over a chain that grows between runs, and period metrics of any aggregate."""

from __future__ import annotations

from pyspark.sql import functions as F

from utxoscope.operators.custom import custom_period_metric
from utxoscope.sources.ingest import validate
from utxoscope.sources.ledger import SCHEMAS, ledger_from_frames, read_ledger
from utxoscope.streaming.ingest_stream import read_clean_table, start_ingest_stream
from utxoscope.streaming.period_stats_stream import TXS_SCHEMA, read_period_stats, start_period_stats_stream
from utxoscope.streaming.stores import due_rows

OUTPUTS = ", ".join(f"{n} {t}" for n, t in SCHEMAS["tx_out"])
BLOCKS = ", ".join(f"{n} {t}" for n, t in SCHEMAS["blocks"])


def key(number: int) -> str:
    return f"{number:064x}"


def test_transaction_counts_once_its_block_appears(spark, tmp_path):
    blocks = [(key(h), h, 600 * h) if SCHEMAS["blocks"][1][0] == "height" else (key(h), 600 * h, h) for h in (100, 105, 150)]
    landing, state = str(tmp_path / "txs"), str(tmp_path / "state")
    spark.createDataFrame([(key(1), key(100), 0), (key(2), key(105), 0), (key(3), key(150), 0)], "txid string, block_hash string, lock_time bigint").select(
        *[n for n, _ in SCHEMAS["txs"]]).write.parquet(landing)
    for known in (2, 3):
        table = spark.createDataFrame(blocks[:known], BLOCKS)
        start_period_stats_stream(spark, landing, table, state, str(tmp_path / "checkpoint"), period_length=20).awaitTermination()
    found = [(r.start_block, r.end_block, r.total_transactions) for r in read_period_stats(spark, state).orderBy("start_block").collect()]
    assert found == [(100, 119, 2), (140, 150, 1)]
    assert "txid" in TXS_SCHEMA


def test_blocks_that_appear_one_after_another(spark, tmp_path):
    """Two transactions of one period wait for different blocks; each is counted when its block comes, and only then."""
    heights = (100, 119, 105, 106)
    blocks = spark.createDataFrame([(key(h), h, 600 * h) for h in heights], "block_hash string, height bigint, block_time bigint").select(*[n for n, _ in SCHEMAS["blocks"]])
    landing, state = str(tmp_path / "txs"), str(tmp_path / "state")
    spark.createDataFrame([(key(k), key(h), 0) for k, h in enumerate(heights)], TXS_SCHEMA).write.parquet(landing)
    for known, total in ((2, 2), (3, 3), (4, 4), (4, 4)):
        table = blocks.filter(F.col("height").isin(list(heights[:known])))
        start_period_stats_stream(spark, landing, table, state, str(tmp_path / "checkpoint"), period_length=20).awaitTermination()
        assert [r.total_transactions for r in read_period_stats(spark, state).collect()] == [total]
        assert due_rows(spark, state, TXS_SCHEMA, table.select("block_hash")) is None


def test_repeats_in_later_files_are_stored_once(spark, tmp_path):
    """The first file has only a broken row, the next two the same output without an address."""
    landing, state = str(tmp_path / "out"), str(tmp_path / "state")
    good = {"txid": key(1), "output_index": 0, "value": 5, "address": None, "script_pubkey": "6a"}
    for row in ({**good, "txid": "broken"}, good, good):
        spark.createDataFrame([tuple(row[n] for n, _ in SCHEMAS["tx_out"])], OUTPUTS).coalesce(1).write.mode("append").parquet(landing)
        start_ingest_stream(spark, "tx_out", landing, OUTPUTS, state, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.txid for r in read_clean_table(spark, state, "tx_out").collect()] == [key(1)]


def test_trailing_line_break_is_rejected(spark):
    row = {"txid": key(1) + "\n", "output_index": 0, "value": 5, "address": None, "script_pubkey": "6a\n"}
    frame = spark.createDataFrame([tuple(row[n] for n, _ in SCHEMAS["tx_out"])], OUTPUTS)
    assert validate(frame, "tx_out").first().reason == "bad txid; bad script_pubkey"


def test_period_metric_takes_any_aggregate(spark, sf0001):
    ledger = read_ledger(spark, f"file://{sf0001}")
    assert ledger.events is not None
    ledger = ledger_from_frames(ledger.blocks, ledger.txs, ledger.tx_in, ledger.tx_out)
    for aggregate in (F.max("value"), F.avg("value"), F.count_distinct("address")):
        metrics = {r.start_block: r.metric for r in custom_period_metric(ledger, "m", ledger.tx_out, aggregate).collect()}
        low = ledger.blocks.agg(F.min("height")).first()[0]
        start = (F.col("height") - F.lit(low)) - (F.col("height") - F.lit(low)) % 1008 + F.lit(low)
        placed = ledger.txs.join(ledger.blocks, "block_hash").select(start.alias("start_block"), "txid").distinct()
        want = {r[0]: float(r[1] or 0) for r in placed.join(ledger.tx_out, "txid").groupBy("start_block").agg(aggregate).collect()}
        assert all(abs(metrics[k] - v) <= 1e-6 * max(1, abs(v)) for k, v in want.items())
