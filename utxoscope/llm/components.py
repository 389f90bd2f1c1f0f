"""Connected components of an edge table that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.storage import stored

_LINKS = "node bigint, root bigint"


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one partition: one link to the smallest member for every other node."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    links = [(x, root) for x in parent if (root := find(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["node", "root"])


def _attach_to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the smallest node around that node."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _attach_to_smallest_parent(links: DataFrame) -> DataFrame:
    """A node with several smaller neighbours is linked to the smallest, and so are the others."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    others = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return others.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of an edge (two bigint columns, no nulls) that is not the smallest of its component.

    Each partition first shrinks its edges to a forest by union-find; rounds of joins then merge the
    forests until every node points straight at the smallest node of its component. A node with
    very many edges is one row per partition after the first step, and its join can be split.
    """
    links = stored(edges.mapInArrow(_local_forest, _LINKS).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.bit_xor(F.xxhash64("root", "node"))).first()
        if now == state or not now[0]:
            return links
        state = now
        links = stored(_attach_to_smallest_parent(_attach_to_smallest_neighbour(links)))
