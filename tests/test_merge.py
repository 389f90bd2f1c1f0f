"""Merging outputs into a stored table, and the detector series of a chain whose blocks appear late."""

from __future__ import annotations

from ledger_builder import LedgerBuilder
from utxoscope.operators.study import adoption_study
from utxoscope.sources.ledger import SCHEMAS
from utxoscope.sources.merge import merge_outputs, read_outputs, unseen
from utxoscope.streaming.adoption_stream import read_adoption_series, start_adoption_stream

SCHEMA = ", ".join(f"{n} {t}" for n, t in SCHEMAS["tx_out"])


def outputs(spark, numbers):
    rows = [{"txid": f"{n:064x}", "output_index": n % 3, "value": n, "address": None, "script_pubkey": "6a"} for n in numbers]
    return spark.createDataFrame([tuple(r[c] for c, _ in SCHEMAS["tx_out"]) for r in rows], SCHEMA)


def stored_values(spark, path):
    return sorted(r.value for r in read_outputs(spark, path).collect())


def test_merge_adds_only_new_outpoints_and_leaves_files_alone(spark, tmp_path):
    path = tmp_path / "tx_out"
    merge_outputs(spark, str(path), outputs(spark, [*range(50), 7, 7]))
    before = {f.name: f.stat().st_mtime_ns for f in path.glob("*.parquet")}
    for _ in range(2):
        merge_outputs(spark, str(path), outputs(spark, range(45, 55)))
    assert stored_values(spark, str(path)) == list(range(55))
    assert before.items() <= {f.name: f.stat().st_mtime_ns for f in path.glob("*.parquet")}.items()


def test_only_a_small_batch_is_computed_twice_to_find_its_new_rows(spark, tmp_path):
    # Rows without a key are never found in the table.
    outputs(spark, range(6)).unionByName(spark.createDataFrame([(None, 0, 90, None, "6a")] * 2, SCHEMA)).write.parquet(str(tmp_path / "new"))
    rows = spark.read.parquet(str(tmp_path / "new"))
    stored, name = outputs(spark, range(4, 9)), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        for limit, times in (("10m", 2), ("-1", 1)):
            spark.conf.set(name, limit)
            found = unseen(rows, stored, ["txid", "output_index"])
            assert sorted(r.value for r in found.collect()) == [0, 1, 2, 3, 90, 90]
            assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == times
    finally:
        spark.conf.set(name, before)


def test_merge_goes_on_after_a_stop(spark, tmp_path):
    """A first merge that stopped leaves a folder without rows, a later one leaves some of its rows."""
    path = tmp_path / "tx_out"
    (path / "_temporary" / "0").mkdir(parents=True)
    assert stored_values(spark, str(path)) == []
    merge_outputs(spark, str(path), outputs(spark, range(20)))
    outputs(spark, range(20, 24)).write.mode("append").parquet(str(path))
    merge_outputs(spark, str(path), outputs(spark, range(20, 30)))
    assert stored_values(spark, str(path)) == list(range(30))


def test_adoption_stream_counts_transactions_once_their_block_appears(spark, tmp_path):
    b = LedgerBuilder()
    first, second, third = b.block(430000), b.block(430010), b.block(431500)
    b.standard("early", [first], 4, [5, 5, 5, 5])
    b.standard("late", [second], 4, [5, 5, 5, 5])
    b.standard("later", [third], 2, [9, 9])
    ledger = b.ledger(spark)
    landing = {t: str(tmp_path / t) for t in ("txs", "tx_in", "tx_out")}
    for table, path in landing.items():
        getattr(ledger, table).write.parquet(path)
    state = str(tmp_path / "state")
    for blocks in (ledger.blocks.where("height = 430000"), ledger.blocks):
        start_adoption_stream(spark, landing, blocks, state, str(tmp_path / "checkpoint")).awaitTermination()
    found = read_adoption_series(spark, ledger.blocks, state)
    want = adoption_study(ledger)
    assert sorted(map(tuple, found.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
