"""Jobs that store their report: what they leave on disk, and that a rerun leaves earlier results readable."""

from __future__ import annotations

import glob
import os

import pytest

from utxoscope.plans import jobs, reports

FILES = {
    "period_stats": ["blockStats.csv"],
    "coinswap_series": ["coinswap_optimized_analysis.csv"],
    "coinjoin_series": ["coinjoin_optimized_analysis.csv"],
    "coinshuffle_series": ["coinshuffle_optimized_analysis.csv"],
    "stealth_series": ["stealthaddress_optimized_analysis.csv"],
    "adoption_study": ["blockStats.csv", "coinswap_optimized_analysis.csv", "coinjoin_optimized_analysis.csv",
                       "coinshuffle_optimized_analysis.csv", "stealthaddress_optimized_analysis.csv"],
    "tx_features": ["rows-*/height_bucket=*"],
    "ledger_ingest": [f"clean/{t}*" for t in ("blocks", "txs", "tx_in", "tx_out")] + ["quarantine"],
}


@pytest.mark.parametrize("name", FILES)
def test_stored_report_can_be_rerun(spark, sf0001, tmp_path, name):
    spark.conf.set("spark.utxoscope.reports.dir", str(tmp_path))
    try:
        first = getattr(reports, name)(spark, sf0001)
        second = getattr(reports, name)(spark, sf0001)
        want = sorted(map(str, getattr(jobs, name)(spark, sf0001).collect()))
        assert sorted(map(str, first.collect())) == sorted(map(str, second.collect())) == want
        folder = reports.report_dir(spark, sf0001, name)
        for file in FILES[name]:
            assert glob.glob(os.path.join(folder, file)), file
        for path in glob.glob(os.path.join(folder, "*.csv")):
            parts = glob.glob(os.path.join(path, "*.csv"))
            lines = open(parts[0]).read().splitlines()
            starts = [int(line.split(",")[0]) for line in lines[1:]]
            assert len(parts) == 1 and lines[0].startswith("start_block,") and starts == sorted(set(starts))
    finally:
        spark.conf.unset("spark.utxoscope.reports.dir")
