"""Keep period statistics current while transaction rows arrive as files.

``txs`` rows are read as a stream of Parquet files; ``blocks`` is read whole
and anchors the grid. Each micro-batch:

1. places its rows (broadcast join with the size-checked blocks side) and
   stores the distinct (period, txid) placements of the batch, partitioned by
   period and batch id (a replayed batch replaces its own partition);
2. recounts distinct txids of only the periods the batch touched, reading
   just those period partitions of the placement store;
3. replaces those periods' rows in the output table (partitioned by period).

Rows whose block is not known yet are kept and placed when the stream is next
started with a ``blocks`` table that has it; the last period, whose span grows
with the chain, is then renewed too.

Late rows therefore update earlier periods, repeated rows are absorbed by the
distinct count, and a restart from the checkpoint neither skips nor
double-counts a file. The final table equals the batch ``period_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from utxoscope.functions.periods import DEFAULT_PERIOD_LENGTH, period_grid
from utxoscope.operators.placement import MAX_BROADCAST_BLOCKS, bounded_broadcast, period_stats_from_counts
from utxoscope.sources.ledger import SCHEMAS, canonical_select
from utxoscope.sources.paths import path_exists
from utxoscope.streaming.stores import due_rows, note_counted, overwrite_partitions, store_path, write_batch

TXS_SCHEMA = ", ".join(f"{n} {t}" for n, t in SCHEMAS["txs"])


def start_period_stats_stream(spark: SparkSession, txs_landing: str, blocks: DataFrame, state_dir: str,
                              checkpoint_location: str, period_length: int = DEFAULT_PERIOD_LENGTH,
                              files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every landed file is processed."""
    blocks = canonical_select(blocks, "blocks")
    grid = period_grid(blocks, period_length)
    side = bounded_broadcast(blocks.select("block_hash", "height"), grid.block_rows, MAX_BROADCAST_BLOCKS)
    placements_path = store_path(state_dir, "placements")
    output_path = store_path(state_dir, "period_stats")
    waiting_path = store_path(state_dir, "waiting")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(side, "block_hash", "left_anti"), waiting_path, batch_id)
        recount(place(batch, batch_id))

    def place(batch: DataFrame, batch_id: int) -> list[int]:
        """Store where the rows belong; the periods they touch, at most one per grid period."""
        placed = (batch.join(side, "block_hash", "inner")
                  .select(grid.start(F.col("height")).alias("start_block"), "txid")
                  .distinct()
                  .withColumn("period", F.col("start_block")))
        write_batch(placed, placements_path, batch_id, extra_partitions=("period",))
        return [r[0] for r in placed.select("period").distinct().collect()]

    def recount(touched: list[int]) -> None:
        if not touched:
            return
        stored = spark.read.parquet(placements_path).filter(F.col("period").isin(touched))
        totals = stored.groupBy("start_block").agg(F.count_distinct("txid").alias("total_transactions"))
        stats = period_stats_from_counts(totals, grid).withColumn("period", F.col("start_block"))
        overwrite_partitions(stats, output_path, "period")

    due = due_rows(spark, state_dir, TXS_SCHEMA, side)
    # Rows that had to wait are placed under negative batch numbers, a new one each time.
    late = place(due[0], -1 - due[1]) if due else []
    if path_exists(spark, output_path):
        last = spark.read.schema("start_block bigint").parquet(output_path).agg(F.max("start_block")).first()[0]
        late += [] if last is None else [last]
    recount(late)
    if due:
        note_counted(due, state_dir)

    reader = spark.readStream.schema(TXS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reader.parquet(txs_landing).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_period_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current period statistics maintained by the stream."""
    return (spark.read.parquet(store_path(state_dir, "period_stats"))
            .select("start_block", "end_block", "total_transactions", "blocks_in_period", "avg_tx_per_block"))
