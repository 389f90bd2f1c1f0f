"""The full study run writes its CSV reports, replaces them on rerun and round-trips exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from utxoscope.operators.series import SERIES_COLUMNS
from utxoscope.plans import jobs
from utxoscope.plans.study import run_study
from utxoscope.sources.export import read_report_csv

SERIES_SCHEMA = ("start_block bigint, end_block bigint, heuristic_count bigint, total_transactions bigint, "
                 "avg_per_block double, avg_tx_per_block double, normalized_ratio double")
STATS_SCHEMA = ("start_block bigint, end_block bigint, total_transactions bigint, blocks_in_period bigint, "
                "avg_tx_per_block double")


def test_run_study_writes_and_replaces(spark, sf0001):
    out = tempfile.mkdtemp(prefix="utxoscope-study-")
    run_study(spark, sf0001, out)
    run_study(spark, sf0001, out)   # a rerun replaces, never appends
    stats = read_report_csv(spark, os.path.join(out, "blockStats.csv"), STATS_SCHEMA)
    expected = jobs.period_stats(spark, sf0001)
    assert sorted(map(tuple, stats.collect())) == sorted(map(tuple, expected.collect()))
    study = jobs.adoption_study(spark, sf0001)
    for detector in ("coinswap_optimized", "coinjoin_optimized", "coinshuffle_optimized",
                     "stealthaddress_optimized"):
        path = os.path.join(out, f"{detector}_analysis.csv")
        got = read_report_csv(spark, path, SERIES_SCHEMA)
        want = study.filter(study.detector == detector).select(*SERIES_COLUMNS)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        lines = open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))).read().splitlines()
        assert lines[0] == ",".join(SERIES_COLUMNS)
        starts = [int(line.split(",")[0]) for line in lines[1:]]
        assert starts == sorted(starts)


def test_unknown_detector_raises(spark, sf0001):
    with pytest.raises(ValueError):
        run_study(spark, sf0001, tempfile.mkdtemp(prefix="utxoscope-study-"), ["coinswap", "nonsense"])
