"""CSV reports: period statistics and detector series, one header line, rows by start_block.

Reports hold one row per period, a size fixed by the chain height and the
period length, so each is written as a single CSV part inside a folder named
after the report (``blockStats.csv/``, ``coinjoin_optimized_analysis.csv/``).
Writes replace an existing report, so a rerun never appends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.operators.series import SERIES_COLUMNS

PERIOD_STATS_FILE = "blockStats.csv"
PERIOD_STATS_COLUMNS = ("start_block", "end_block", "total_transactions", "blocks_in_period", "avg_tx_per_block")


def write_report_csv(df: DataFrame, path: str, order_by: str = "start_block") -> None:
    """Write a per-period report as one CSV part with a header, ordered by ``order_by``."""
    (df.repartition(1).sortWithinPartitions(order_by)
     .write.mode("overwrite").option("header", True).csv(path))


def export_period_stats(stats: DataFrame, out_dir: str, file_name: str = PERIOD_STATS_FILE) -> str:
    path = os.path.join(out_dir, file_name)
    write_report_csv(stats.select(*PERIOD_STATS_COLUMNS), path)
    return path


def series_file_name(detector: str) -> str:
    return f"{detector}_analysis.csv"


def export_series(study: DataFrame, detector: str, out_dir: str, file_name: str | None = None) -> str:
    """Write one detector's rows of a long study frame; raises when the detector has no rows."""
    rows = study.filter(F.col("detector") == detector).select(*SERIES_COLUMNS)
    if rows.limit(1).count() == 0:
        raise ValueError(f"no results for detector {detector!r}")
    path = os.path.join(out_dir, file_name or series_file_name(detector))
    write_report_csv(rows, path)
    return path


def read_report_csv(spark, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
