"""Ingest parser dump files as they land: validate, quarantine, deduplicate, append.

One stream per table. Each micro-batch validates its rows with the batch
rules, stores the rejected rows with their reason under its batch id, and
appends the passing rows that the clean table does not hold yet, in one
partition of their own. A small batch is broadcast for that comparison, so the
clean table is scanned but not shuffled. Rows read, kept and rejected are
counted while these rows are written, and stored last.
A replayed batch replaces its own partitions and excludes them from the
duplicate check, so a restart never reads a file twice nor stores a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from utxoscope.sources.compact import packed, unpacked
from utxoscope.sources.ingest import LEDGER_TABLES, validate, with_empty_scripts
from utxoscope.sources.ledger import SCHEMAS
from utxoscope.sources.merge import unseen
from utxoscope.sources.paths import path_exists
from utxoscope.streaming.stores import store_path, write_batch

TALLY = "rows_read bigint, rows_kept bigint, rows_rejected bigint"


def _read_clean(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The clean table, which has no files yet when every row so far was rejected."""
    schema = ", ".join(f"{n} {t}" for n, t in (*SCHEMAS[table], ("batch_id", "int")))
    return spark.read.schema(schema).parquet(store_path(state_dir, f"clean/{table}"))


def start_ingest_stream(spark: SparkSession, table: str, landing: str, raw_schema: str, state_dir: str,
                        checkpoint_location: str, fmt: str = "parquet",
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting files of one table; ``raw_schema`` is the dump's schema (either spelling)."""
    if table not in LEDGER_TABLES:
        raise ValueError(f"unknown table {table!r}")
    # Compared as one struct, a row without an address equals its stored copy. Ids and scripts are packed for the shuffle.
    row = F.struct(*[(packed(F.col(n)) if t == "string" else F.col(n)).alias(n) for n, t in SCHEMAS[table]]).alias("row")
    columns = [(unpacked(F.col(f"row.{n}")) if t == "string" else F.col(f"row.{n}")).alias(n) for n, t in SCHEMAS[table]]
    clean_path = store_path(state_dir, f"clean/{table}")
    quarantine_path = store_path(state_dir, f"quarantine/{table}")
    tally_path = store_path(state_dir, f"tallies/{table}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = validate(with_empty_scripts(batch) if fmt == "csv" else batch, table).persist()
        try:
            read, kept = Observation(), Observation()
            counted = checked.observe(read, F.count(F.lit(1)).alias("rows_read"),
                                      F.count_if(F.col("reason") != "").alias("rows_rejected"))
            write_batch(counted.filter(F.col("reason") != ""), quarantine_path, batch_id)
            fresh = checked.filter(F.col("reason") == "").select(row).distinct()
            if path_exists(spark, clean_path):
                stored = _read_clean(spark, state_dir, table).filter(F.col("batch_id") != batch_id)
                fresh = unseen(fresh, stored.select(row), ["row"])
            write_batch(fresh.select(*columns).observe(kept, F.count(F.lit(1)).alias("rows_kept")), clean_path, batch_id)
            tally = [F.lit(n).cast("bigint").alias(c) for c, n in {**read.get, **kept.get}.items()]
            write_batch(spark.range(0, 1, numPartitions=1).select(*tally), tally_path, batch_id)
        finally:
            checked.unpersist()

    reader = spark.readStream.schema(raw_schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    source = reader.format(fmt).option("header", "true").load(landing) if fmt == "csv" else reader.format(fmt).load(landing)
    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_stream_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per table: rows read, distinct rows kept and rows rejected so far."""
    frames = []
    for table in LEDGER_TABLES:
        tallies = store_path(state_dir, f"tallies/{table}")
        clean = store_path(state_dir, f"clean/{table}")
        if not path_exists(spark, tallies):
            continue
        parts = spark.read.schema(f"{TALLY}, batch_id int").parquet(tallies)
        # Batches stored by earlier versions have no tally of the rows kept; these are counted in the clean table.
        untallied = [r[0] for r in parts.filter(F.col("rows_kept").isNull()).select("batch_id").collect()]
        parts = parts.drop("batch_id")
        if untallied and path_exists(spark, clean):
            parts = parts.unionByName(_read_clean(spark, state_dir, table).filter(F.col("batch_id").isin(untallied))
                                      .select(F.lit(1).cast("bigint").alias("rows_kept")), allowMissingColumns=True)
        frames.append(parts.agg(F.lit(table).alias("table_name"), *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_kept", "rows_rejected")]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_clean_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    return _read_clean(spark, state_dir, table).select(*[n for n, _ in SCHEMAS[table]])
