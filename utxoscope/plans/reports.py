"""Jobs that store their report and return the stored rows.

Each takes a SparkSession and a ledger folder, like those in ``utxoscope.plans.jobs``, and writes to
a folder of its own for that ledger and job. A rerun replaces the named reports there, but stores the
rows that it returns in a new place, so that the result of an earlier run stays readable. The setting
``spark.utxoscope.reports.dir`` names the place for them; by default they go below the checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from utxoscope.operators import detectors as det
from utxoscope.operators.features import TABLE_COLUMNS, write_tx_features
from utxoscope.operators.placement import grid_for
from utxoscope.operators.value_quantiles import value_quantiles, value_summaries
from utxoscope.plans import jobs
from utxoscope.plans.study import write_study
from utxoscope.session import shared_dir
from utxoscope.sources.export import export_period_stats, series_file_name, write_report_csv
from utxoscope.sources.ingest import ingest_ledger
from utxoscope.sources.ledger import read_ledger


def report_dir(spark: SparkSession, ledger_dir: str, job: str) -> str:
    """Where ``job`` stores its report on the ledger in ``ledger_dir``."""
    base = spark.conf.get("spark.utxoscope.reports.dir", None)
    base = base or f"{shared_dir(spark)}/reports"
    name = f"{os.path.basename(os.path.normpath(ledger_dir))}-{zlib.crc32(ledger_dir.encode()):08x}"
    return f"{base}/{name}/{job}"


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows-{uuid.uuid4()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def period_stats(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Period statistics, with ``blockStats.csv``."""
    folder = report_dir(spark, ledger_dir, "period_stats")
    stats = _stored(jobs.period_stats(spark, ledger_dir), folder)
    export_period_stats(stats, folder)
    return stats


def _series(spark: SparkSession, ledger_dir: str, name: str, rows: DataFrame) -> DataFrame:
    folder = report_dir(spark, ledger_dir, f"{name}_series")
    rows = _stored(rows, folder)
    write_report_csv(rows, f"{folder}/{series_file_name(det.SERIES_NAMES[name])}")
    return rows


def coinswap_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The CoinSwap series, with its CSV file."""
    return _series(spark, ledger_dir, "coinswap", jobs.coinswap_series(spark, ledger_dir))


def coinjoin_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The CoinJoin series, with its CSV file."""
    return _series(spark, ledger_dir, "coinjoin", jobs.coinjoin_series(spark, ledger_dir))


def coinshuffle_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The CoinShuffle series, with its CSV file."""
    return _series(spark, ledger_dir, "coinshuffle", jobs.coinshuffle_series(spark, ledger_dir))


def stealth_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The stealth address series, with its CSV file."""
    return _series(spark, ledger_dir, "stealth", jobs.stealth_series(spark, ledger_dir))


def adoption_study(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All four series, with the CSV files of the full study run."""
    return write_study(spark, ledger_dir, report_dir(spark, ledger_dir, "adoption_study"))


def tx_features(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The feature table, stored by height."""
    path = f"{report_dir(spark, ledger_dir, 'tx_features')}/rows-{uuid.uuid4()}"
    write_tx_features(jobs.tx_features(spark, ledger_dir), path)
    return spark.read.parquet(path).select(*TABLE_COLUMNS)


def output_value_quantiles(spark: SparkSession, ledger_dir: str, lengths: tuple[int, ...] = (1008, 4032, 52416)) -> DataFrame:
    """Output-value quantiles of CoinJoins and other transactions, for several period lengths, from one stored summary per period."""
    ledger = read_ledger(spark, ledger_dir, with_events=False)
    grid = grid_for(ledger)
    summaries = _stored(value_summaries(ledger, grid), report_dir(spark, ledger_dir, "output_value_quantiles"))
    return value_quantiles(summaries, grid.lo or 0, list(lengths))


def ledger_ingest(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rows read, kept and rejected by table, with the clean tables and the rejected rows."""
    folder = report_dir(spark, ledger_dir, "ledger_ingest")
    return _stored(ingest_ledger(spark, ledger_dir, f"{folder}/clean", f"{folder}/quarantine"), folder)
