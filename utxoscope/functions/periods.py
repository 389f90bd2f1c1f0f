"""The period grid: tumbling ranges of block heights.

Periods start at the lowest height found in ``blocks`` and run for
``length`` heights each; the last one is clipped to the highest height. A
period's length in blocks is a height span, so heights without a block still
count. The grid is anchored by two scalars, so assigning a height to its
period is pure arithmetic inside whole-stage code generation: no join against
a period table is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PERIOD_LENGTH = 1008


@dataclass(frozen=True)
class PeriodGrid:
    """Anchors of the grid; ``lo`` and ``hi`` are None for an empty ledger."""

    lo: int | None
    hi: int | None
    length: int
    block_rows: int

    @property
    def empty(self) -> bool:
        return self.lo is None

    def start(self, height: Column) -> Column:
        """First height of the period holding ``height``."""
        if self.empty:
            return F.lit(None).cast("bigint")
        offset = height - F.lit(self.lo)
        return (height - F.pmod(offset, F.lit(self.length))).cast("bigint")

    def end(self, start: Column) -> Column:
        """Last height of the period starting at ``start``, clipped to ``hi``."""
        if self.empty:
            return F.lit(None).cast("bigint")
        return F.least(start + F.lit(self.length - 1), F.lit(self.hi)).cast("bigint")

    def blocks_in(self, start: Column) -> Column:
        """Height span of the period starting at ``start``."""
        return (self.end(start) - start + F.lit(1)).cast("bigint")

    def with_length(self, length: int) -> "PeriodGrid":
        check_period_length(length)
        return PeriodGrid(self.lo, self.hi, length, self.block_rows)


def check_period_length(length: int) -> None:
    if int(length) != length or length < 1:
        raise ValueError(f"period length must be a positive integer, got {length!r}")


def period_grid(blocks: DataFrame, length: int = DEFAULT_PERIOD_LENGTH) -> PeriodGrid:
    """Anchor the grid on ``blocks``: one small aggregate, collected as three scalars."""
    check_period_length(length)
    row = blocks.agg(F.min("height").alias("lo"), F.max("height").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    lo = None if row is None or row["lo"] is None else int(row["lo"])
    hi = None if row is None or row["hi"] is None else int(row["hi"])
    return PeriodGrid(lo, hi, int(length), int(row["n"]) if row is not None else 0)
