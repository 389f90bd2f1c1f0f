"""Joining rows with facts about their group when one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, share: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group.

    ``groups`` has one row for each value of ``keys`` (no nulls), and in ``size`` how many of ``rows`` have it. Fewer
    than ``share`` groups can hold more than that part of all rows each, so these are broadcast and their rows stay
    where they are. The others meet their group in a shuffle, where no key is large. Both tables are read
    twice, so they are best stored before.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large, small = groups.where(F.col(size) > total / share), groups.where(F.col(size) <= total / share)
    others = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(large), keys).unionByName(others.join(small, keys))
