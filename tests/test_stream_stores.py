"""What the streams keep and shuffle is short, and it is right whichever rows arrive first."""

from __future__ import annotations

import os

from ledger_builder import LedgerBuilder
from utxoscope.operators.study import adoption_study
from utxoscope.sources.ledger import SCHEMAS
from utxoscope.streaming import adoption_stream, ingest_stream
from utxoscope.streaming.stores import write_batch


def test_adoption_stream_after_every_batch(spark, tmp_path, monkeypatch):
    b = LedgerBuilder()
    blocks = [b.block(430000 + 1008 * k) for k in range(3)]
    for k in range(9):
        b.standard(f"mix-{k}", [blocks[k % 3]], 4, [10, 10, 10, 10 + k % 2])
    ledger, kinds, count = b.ledger(spark), set(), adoption_stream.study_counts

    def watched(view, grid):
        kinds.update(dict(t.dtypes)["txid"] for t in (view.txs, view.tx_in, view.tx_out))
        return count(view, grid)

    monkeypatch.setattr(adoption_stream, "study_counts", watched)
    landing, state = {t: str(tmp_path / t) for t in adoption_stream.STREAMED}, str(tmp_path / "state")
    late = ledger.txs.filter(ledger.txs.block_hash == blocks[2])
    # All periods but one; then outputs alone; then the last period.
    for arriving in ({"txs": ledger.txs.subtract(late), "tx_in": ledger.tx_in, "tx_out": ledger.tx_out.limit(0)}, {"tx_out": ledger.tx_out}, {"txs": late}):
        for table, rows in arriving.items():
            rows.write.mode("append").parquet(landing[table])
        adoption_stream.start_adoption_stream(spark, landing, ledger.blocks, state, str(tmp_path / "checkpoint")).awaitTermination()
    found = adoption_stream.read_adoption_series(spark, ledger.blocks, state).collect()
    assert sorted(found) == sorted(adoption_study(ledger).collect()) and sum(r.heuristic_count for r in found) >= 9
    assert kinds == {"binary"} and all(f.endswith(".zstd.parquet") for _, _, files in os.walk(f"{state}/tx_in") for f in files if f.startswith("part-"))


def test_adoption_stream_reads_stored_transactions_once_a_batch(spark, tmp_path, monkeypatch):
    b = LedgerBuilder()
    blocks = [b.block(430000 + 1008 * k) for k in range(3)]
    for k in range(12):
        b.standard(f"mix-{k}", [blocks[k % 3]], 4, [10, 10, 10, 10 + k % 2])
    ledger, reads, read = b.ledger(spark), [], adoption_stream.read_store
    monkeypatch.setattr(adoption_stream, "read_store", lambda s, path, schema: reads.append(os.path.basename(path)) or read(s, path, schema))
    landing, state = {t: str(tmp_path / t) for t in adoption_stream.STREAMED}, str(tmp_path / "state")
    # Both batches have transactions in all three periods; the second is followed by one for a single period.
    later = [spark.createDataFrame(rows, ledger.txs.schema) for rows in (b.txs[6:11], b.txs[11:])]
    for arriving in ({"txs": spark.createDataFrame(b.txs[:6], ledger.txs.schema), "tx_in": ledger.tx_in, "tx_out": ledger.tx_out}, {"txs": later[0]}, {"txs": later[1]}):
        for table, rows in arriving.items():
            rows.write.mode("append").parquet(landing[table])
        adoption_stream.start_adoption_stream(spark, landing, ledger.blocks, state, str(tmp_path / "checkpoint")).awaitTermination()
        assert reads.count("txs") == 1
        reads.clear()
    found = adoption_stream.read_adoption_series(spark, ledger.blocks, state).collect()
    assert sorted(found) == sorted(adoption_study(ledger).collect())


def test_ingest_stream_compares_packed_rows(spark, tmp_path, monkeypatch):
    b = LedgerBuilder()
    # Made up: scripts in either case and as text, and an output without an address.
    b.transaction("t", [], [], [1, 2, 3, 4], addresses=["a", None, "c", "d"], scripts=["6a", "6A0b", "OP_RETURN x", ""])
    rows, kinds, unseen = spark.createDataFrame(b.tx_out, ", ".join(f"{n} {t}" for n, t in SCHEMAS["tx_out"])), set(), ingest_stream.unseen

    def watched(fresh, stored, keys):
        kinds.update(fresh.dtypes + stored.dtypes)
        return unseen(fresh, stored, keys)

    monkeypatch.setattr(ingest_stream, "unseen", watched)
    landing, state = str(tmp_path / "out"), str(tmp_path / "state")
    for part in (rows.limit(2), rows):
        part.write.mode("append").parquet(landing)
        ingest_stream.start_ingest_stream(spark, "tx_out", landing, rows.schema.simpleString()[7:-1].replace(":", " "), state, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(map(str, ingest_stream.read_clean_table(spark, state, "tx_out").collect())) == sorted(map(str, rows.collect()))
    assert kinds == {("row", "struct<txid:binary,output_index:bigint,value:bigint,address:binary,script_pubkey:binary>")}


def test_ingest_stream_counts_rows_without_reading_the_clean_table(spark, tmp_path):
    schema = ", ".join(f"{n} {t}" for n, t in SCHEMAS["blocks"])
    landing, state = str(tmp_path / "blocks"), str(tmp_path / "state")
    good = [(f"{n:064x}", n, n) for n in range(5)]
    # Made up: a first batch of bad rows only, an empty one, one with repeats, and one that was here before.
    for rows in ([("no hash", 1, 1), (None, 1, 1)], [], [*good[:3], good[0], ("0" * 64, -1, 1)], good):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        ingest_stream.start_ingest_stream(spark, "blocks", landing, schema, state, str(tmp_path / "checkpoint")).awaitTermination()
    counts = ingest_stream.ingest_stream_counts(spark, state)
    assert [tuple(r) for r in counts.collect()] == [("blocks", 12, 5, 3)]
    assert not [f for f in counts.inputFiles() if "/clean/" in f]
    # A tally as it was stored before it held the rows kept.
    write_batch(spark.createDataFrame([(5, 1)], "rows_read bigint, rows_rejected bigint"), f"{state}/tallies/blocks", 2)
    assert [tuple(r) for r in ingest_stream.ingest_stream_counts(spark, state).collect()] == [("blocks", 12, 5, 3)]
