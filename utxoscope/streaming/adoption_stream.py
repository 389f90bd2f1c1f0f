"""Keep the four detector series current while ledger rows arrive as files, in any order.

``txs``, ``tx_in`` and ``tx_out`` arrive as three file streams, merged into one
stream of tagged rows so that a single micro-batch function sees them in one
order; ``blocks`` is read whole and anchors the grid. Each micro-batch:

1. stores its rows per table under its batch id (a replay replaces them);
2. finds the transactions whose features may have changed: those with new
   placement, input or output rows, and those spending an outpoint that just
   arrived (an input that came before the output it spends resolves now);
3. finds the periods where those transactions are placed and recomputes the
   detector counts of exactly those periods, with the same feature plan as the
   batch study, from the stored inputs and outputs that their transactions need
   (where every period has new transactions, those are all, and step 2 is left out);
4. replaces those periods in the per-period count table.

Transactions whose block is not known yet are noted, and counted when the
stream is next started with a ``blocks`` table that has it. The series are read
from the count table. After all rows have arrived the result equals the batch
``adoption_study``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from utxoscope.functions.periods import DEFAULT_PERIOD_LENGTH, period_grid
from utxoscope.operators import detectors as det
from utxoscope.operators.placement import MAX_BROADCAST_BLOCKS, bounded_broadcast
from utxoscope.operators.series import long_series
from utxoscope.operators.study import study_counts
from utxoscope.sources.compact import with_packed_txids
from utxoscope.sources.ledger import SCHEMAS, Ledger, canonical_select
from utxoscope.streaming.stores import (due_rows, note_counted, overwrite_partitions, read_store, store_path, stored_partitions,
                                        write_batch)

STREAMED = ("txs", "tx_in", "tx_out")
ALL_COLUMNS = list(dict.fromkeys(n for t in STREAMED for n, _ in SCHEMAS[t]))
TYPES = {n: t for table in STREAMED for n, t in SCHEMAS[table]}


def _schema(table: str) -> str:
    return ", ".join(f"{n} {t}" for n, t in SCHEMAS[table])


def _tagged(df: DataFrame, table: str) -> DataFrame:
    present = {n for n, _ in SCHEMAS[table]}
    return df.select(F.lit(table).alias("_table"),
                     *[(F.col(n) if n in present else F.lit(None).cast(TYPES[n])).alias(n) for n in ALL_COLUMNS])


def start_adoption_stream(spark: SparkSession, landing: dict[str, str], blocks: DataFrame, state_dir: str,
                          checkpoint_location: str, period_length: int = DEFAULT_PERIOD_LENGTH,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing`` = {"txs": dir, "tx_in": dir, "tx_out": dir}."""
    blocks = canonical_select(blocks, "blocks")
    grid = period_grid(blocks, period_length)
    side = bounded_broadcast(blocks.select("block_hash", "height"), grid.block_rows, MAX_BROADCAST_BLOCKS)
    paths = {t: store_path(state_dir, t) for t in STREAMED}
    counts_path = store_path(state_dir, "period_counts")
    waiting_path = store_path(state_dir, "waiting")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = {t: batch.filter(F.col("_table") == t).select(*[n for n, _ in SCHEMAS[t]]) for t in STREAMED}
            for table, rows in arrived.items():
                write_batch(rows, paths[table], batch_id)
            write_batch(arrived["txs"].join(side, "block_hash", "left_anti"), waiting_path, batch_id)
            placed = arrived["txs"].join(side, "block_hash").select(grid.start(F.col("height")).alias("period")).distinct()
            periods = {r[0] for r in placed.collect()}
            if periods and {str(p) for p in periods} >= stored_partitions(spark, counts_path, "period"):
                # Every period counted so far has new transactions, so no search is needed for those that changed.
                store_counts(Ledger(blocks, *(read_store(spark, paths[t], _schema(t)) for t in STREAMED)), periods)
                return
            new_outpoints = arrived["tx_out"].select(F.col("txid").alias("prev_txid"),
                                                     F.col("output_index").alias("prev_index"))
            spenders = (read_store(spark, paths["tx_in"], _schema("tx_in"))
                        .join(new_outpoints, ["prev_txid", "prev_index"], "left_semi").select("txid"))
            recount(batch.select("txid").unionByName(spenders))
        finally:
            batch.unpersist()

    def store_counts(view: Ledger, periods: Iterable[int]) -> None:
        counts = study_counts(with_packed_txids(view), grid).withColumn("period", F.col("start_block"))
        overwrite_partitions(counts.filter(F.col("period").isin(list(periods))), counts_path, "period")

    def recount(changed: DataFrame) -> None:
        """Renew the counts of every period in which a transaction of ``changed`` is placed."""
        txs, tx_in, tx_out = (read_store(spark, paths[t], _schema(t)) for t in STREAMED)
        placed = txs.join(side, "block_hash").withColumn("period", grid.start(F.col("height")))
        # At most one number for each period of the grid.
        touched = [r[0] for r in placed.join(changed.distinct(), "txid", "left_semi").select("period").distinct().collect()]
        if not touched:
            return
        members = placed.filter(F.col("period").isin(touched)).select(*txs.columns)
        ids = members.select("txid").distinct()
        inputs = tx_in.join(ids, "txid", "left_semi")
        # Their own outputs and those that they spend.
        needed = ids.unionByName(inputs.select(F.col("prev_txid").alias("txid"))).distinct()
        store_counts(Ledger(blocks=blocks, txs=members, tx_in=inputs, tx_out=tx_out.join(needed, "txid", "left_semi")), touched)

    due = due_rows(spark, state_dir, _schema("txs"), side)
    if due:
        recount(due[0].select("txid"))
        note_counted(due, state_dir)

    streams = []
    for table in STREAMED:
        reader = spark.readStream.schema(_schema(table))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        streams.append(_tagged(reader.parquet(landing[table]), table))
    merged = streams[0]
    for other in streams[1:]:
        merged = merged.unionByName(other)
    writer = merged.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_adoption_series(spark: SparkSession, blocks: DataFrame, state_dir: str,
                         period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """The current long series from the maintained per-period counts."""
    grid = period_grid(canonical_select(blocks, "blocks"), period_length)
    counts = spark.read.parquet(store_path(state_dir, "period_counts")).drop("period")
    return long_series(counts, grid, {n: det.SERIES_NAMES[n] for n in det.STUDY_DETECTORS})
