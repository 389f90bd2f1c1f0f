"""Period grid rules: anchoring, clipping, empty periods and distinct counting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledger_builder import LedgerBuilder
from utxoscope.functions.periods import PeriodGrid, check_period_length
from utxoscope.operators.diagnostics import empty_periods
from utxoscope.operators.placement import grid_for, period_stats
from utxoscope.operators.series import normalize


@pytest.fixture(scope="module")
def sparse(spark):
    b = LedgerBuilder()
    # Heights start at 430000 (not a multiple of 1008); 432100 leaves period 431008 empty.
    h_a = b.block(430000)
    h_b = b.block(430500)
    h_c = b.block(432100)
    h_d = b.block(433050)
    b.transaction("t1", [h_a], [], [1])
    b.transaction("t2", [h_a, h_b], [], [1])     # twice in one period: counts once
    b.transaction("t3", [h_b, h_c], [], [1])     # in two periods: counts in both
    b.transaction("t4", [h_d], [], [1])
    b.transaction("orphan", [b.block(999999, label="unused") and "f" * 64], [], [1])
    return b.ledger(spark)


def test_grid_anchors_and_clipping(sparse):
    grid = grid_for(sparse)
    assert (grid.lo, grid.hi) == (430000, 999999)
    rows = period_stats(sparse).orderBy("start_block").collect()
    assert [(r.start_block, r.end_block, r.total_transactions) for r in rows] == [
        (430000, 431007, 3), (432016, 433023, 1), (433024, 434031, 1)]
    assert all(r.blocks_in_period == 1008 for r in rows)


def test_last_period_is_clipped(spark):
    grid = PeriodGrid(lo=430000, hi=431500, length=1008, block_rows=2)
    df = spark.createDataFrame([(431008, 5)], "start_block bigint, total_transactions bigint")
    row = normalize(df.withColumn("heuristic_count", F.lit(1)), grid).first()
    assert row.end_block == 431500
    assert row.avg_tx_per_block == 5 / 493
    assert row.normalized_ratio == (1 / 493) / (5 / 493)


def test_empty_periods_tile_the_grid(spark, sparse):
    grid = grid_for(sparse)
    empty = {r.start_block for r in empty_periods(spark, sparse, grid).collect()}
    full = {r.start_block for r in period_stats(sparse).collect()}
    assert not empty & full
    assert len(empty | full) == (grid.hi - grid.lo) // grid.length + 1


@pytest.mark.parametrize("bad", [0, -3, 2.5])
def test_bad_period_length(bad):
    with pytest.raises(ValueError):
        check_period_length(bad)


def test_empty_blocks_give_empty_results(spark):
    ledger = LedgerBuilder().ledger(spark)
    assert period_stats(ledger).count() == 0
