"""Exact duplicates by deterministic naming of blocks.

Texts are cut into blocks of fixed size. Sorting the blocks gives equal blocks the same integer
name; then the names of adjacent blocks are paired and the pairs named in turn, until one name
stands for each whole text. Names come from comparing contents, so two texts share one exactly
when they are equal: no hash collision can merge them.

The sort is by a hash and position, which spreads a block that thousands of texts share over many
partitions. Such a block gets one name in each; the few blocks at the edges of partitions are
compared once more to give it a single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.groups import with_group
from utxoscope.llm.selection import only_rows
from utxoscope.llm.storage import stored

_NAMED = "doc_id bigint, text_hash bigint, place bigint, blocks bigint, name bigint, edge binary"


def _name_sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal blocks in one sorted partition.

    ``edge`` is set only in extra rows at the end, which hold the blocks that other partitions may
    share: those with the first or the last hash.
    """
    name = (TaskContext.get().partitionId() << 36) - 1
    before, lowest, at_start, at_end = None, None, {}, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        block, key = batch["block"], batch["block_hash"].to_numpy()
        new = np.ones(len(block), np.int64)
        new[0] = before is None or before != block[0].as_py()
        new[1:] = pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)
        names = name + np.cumsum(new)
        lowest = key[0] if lowest is None else lowest
        at_end = {n: x for n, x in at_end.items() if x[0] == key[-1]}
        for i in np.flatnonzero(new.astype(bool) & ((key == lowest) | (key == key[-1]))):
            (at_start if key[i] == lowest else at_end)[int(names[i])] = (key[i], block[int(i)].as_py())
        name, before = int(names[-1]), block[-1].as_py()
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "text_hash", "place", "blocks")), pa.array(names), pa.nulls(len(block), pa.binary())], names=["doc_id", "text_hash", "place", "blocks", "name", "edge"])
    edges = at_start | at_end
    empty = pa.nulls(len(edges), pa.int64())
    yield pa.RecordBatch.from_arrays([empty] * 4 + [pa.array(list(edges), pa.int64()), pa.array([x[1] for x in edges.values()], pa.binary())], names=["doc_id", "text_hash", "place", "blocks", "name", "edge"])


def _named_texts(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id, text_hash, blocks, name``: equal texts, and only they, agree in the last two."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    cut = F.transform(F.array(content), lambda x: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(x) / block_bytes), F.lit(1)).cast("int") - 1),
        lambda i: F.substring(x, i * block_bytes + 1, F.lit(block_bytes))))[0]
    blocks = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.ceil(F.octet_length(content) / block_bytes).alias("blocks"), F.posexplode(cut).alias("place", "block"))
        .select("doc_id", "text_hash", F.col("place").cast("bigint").alias("place"), F.greatest("blocks", F.lit(1)).cast("bigint").alias("blocks"), "block", F.xxhash64("block").alias("block_hash"))
    )
    dealt = blocks.repartitionByRange("block_hash", "text_hash", "doc_id", "place").sortWithinPartitions("block_hash", "block")
    rows = stored(dealt.mapInArrow(_name_sorted_blocks, _NAMED))
    edges = rows.where("edge is not null")
    aliases = edges.join(edges.groupBy("edge").agg(F.min("name").alias("alias")), "edge").where("name <> alias").select("name", "alias")
    # Two names at most for each partition of the sort, unless hashes collide there.
    level = rows.where("edge is null").join(F.broadcast(aliases), "name", "left").select("doc_id", "text_hash", "place", "blocks", F.coalesce("alias", "name").alias("name"))

    whole = level.where("blocks = 1").select("doc_id", "text_hash", "blocks", "name")
    level = level.where("blocks > 1")
    width = level.agg(F.max("blocks")).first()[0] or 1
    while width > 1:
        left, right = (F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = stored(
            level.groupBy("doc_id", "text_hash", "blocks", F.floor(F.col("place") / 2).alias("place"))
            .agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right"))
        )
        names = stored(pairs.select("left", "right").distinct().withColumn("name", F.monotonically_increasing_id()))
        level = pairs.join(names, ["left", "right"]).select("doc_id", "text_hash", "place", "blocks", "name")
        width = (width + 1) // 2
    return whole.union(level.select("doc_id", "text_hash", "blocks", "name")).distinct()


def _sha256() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def exact_duplicates(docs: DataFrame, block_bytes: int = 32_768) -> DataFrame:
    """Group equal texts: one row per row of ``docs`` (``doc_id`` bigint, ``text``).

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are compared as they are; null
    equals empty. The largest ``doc_id`` of a group stays; a null one only where no row has another.
    Repeated rows count and are returned as often as given, with the same verdict. Other columns
    are ignored; an empty table gives an empty result.
    """
    names = _named_texts(docs, block_bytes)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sha256().alias("text_sha256"))
    here = rows.join(names.withColumnsRenamed({"doc_id": "named_id", "text_hash": "named_hash"}), F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("text_hash") == F.col("named_hash")))
    here = stored(here.select("doc_id", "text_sha256", "blocks", "name"))
    groups = stored(here.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return with_group(here, groups, ["blocks", "name"], "group_size").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps: one row for each different text, all columns."""
    return only_rows(docs, exact_duplicates(docs).where("kept").select("doc_id", "text_sha256"), _sha256())
