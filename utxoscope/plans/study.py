"""The full study run: period statistics, every detector series and the summary, written to disk.

The long study frame is computed once by a single plan and stored as Parquet
under the output folder; every report is then read from that small stored
table, so no report recomputes the ledger joins and a lost executor only
repeats the stage it was running. Each run stores a table of its own, so what an
earlier run returned can still be read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from utxoscope.functions.periods import DEFAULT_PERIOD_LENGTH
from utxoscope.operators import detectors as det
from utxoscope.operators.placement import grid_for, period_stats_from_counts
from utxoscope.operators.series import detector_summary, long_series, summary_report
from utxoscope.operators.study import study_counts
from utxoscope.sources.export import export_period_stats, export_series
from utxoscope.sources.ledger import read_ledger

STUDY_TABLE = "_study_counts"


def write_study(spark: SparkSession, ledger_dir: str, out_dir: str,
                detectors=det.STUDY_DETECTORS, period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """Compute and write blockStats.csv and one <detector>_analysis.csv per detector; returns the long study frame.

    Raises ValueError on an unknown detector name before any work starts. Reruns replace every report.
    """
    names = list(detectors)
    for name in names:
        det.detector(name)
    ledger = read_ledger(spark, ledger_dir, with_events=False)
    grid = grid_for(ledger, period_length)
    counts_path = os.path.join(out_dir, f"{STUDY_TABLE}-{uuid.uuid4()}")
    study_counts(ledger, grid, names).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)

    export_period_stats(period_stats_from_counts(counts.select("start_block", "total_transactions"), grid),
                        out_dir)
    labels = {name: det.SERIES_NAMES.get(name, name) for name in names}
    study = long_series(counts, grid, labels)
    for label in labels.values():
        export_series(study, label, out_dir)
    return study


def run_study(spark: SparkSession, ledger_dir: str, out_dir: str,
              detectors=det.STUDY_DETECTORS, period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """:func:`write_study` and the summary, of which it returns the lines."""
    summary = summary_report(detector_summary(write_study(spark, ledger_dir, out_dir, detectors, period_length)))
    summary.repartition(1).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "summary.csv"))
    return summary


def print_summary(summary: DataFrame) -> None:
    """Print the summary as a table, one row for each detector."""
    summary.orderBy("name").show(summary.count(), truncate=False)
