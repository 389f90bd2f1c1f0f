"""Approximate variants stay within 5% (or 2 for counts below 40) of the exact results."""

from __future__ import annotations

from utxoscope.plans import jobs


def _close(approx: int, exact: int) -> bool:
    if exact == 0:
        return approx == 0
    if exact < 40:
        return abs(approx - exact) <= 2
    return abs(approx - exact) <= 0.05 * exact


def test_period_stats_approx(spark, sf001):
    exact = {r.start_block: r for r in jobs.period_stats(spark, sf001).collect()}
    approx = {r.start_block: r for r in jobs.period_stats_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key].end_block == row.end_block
        assert approx[key].blocks_in_period == row.blocks_in_period
        assert _close(approx[key].total_transactions, row.total_transactions)


def test_adoption_approx(spark, sf001):
    exact = {(r.detector, r.start_block): r for r in jobs.adoption_study(spark, sf001).collect()}
    approx = {(r.detector, r.start_block): r for r in jobs.adoption_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key].end_block == row.end_block
        assert _close(approx[key].heuristic_count, row.heuristic_count), key
        assert _close(approx[key].total_transactions, row.total_transactions), key
