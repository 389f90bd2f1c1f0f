"""Near-duplicate groups by SuperMinHash signatures, banding, exact verification and union-find.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches a
threshold; a group is everything reachable over links.

* Signature. Each shingle visits the signature's slots in its own pseudo-random order and offers
  the slot it reaches in step j a value in [j, j + 1). Once every slot holds a value below the
  current step, later steps cannot change anything and stop. Because a shingle's values have
  distinct ranks, similarity estimates vary less than with independent hashes.
* Banding. Slots are hashed in bands. With 42 bands of 6, two sets of similarity 0.8 share no
  band with probability 3e-6.
* Estimate. One bit of every slot says how far two sets can be alike. Candidates that differ in so
  many of the 256 bits that a similarity at the threshold is ruled out (six standard deviations)
  are dropped before any text is moved.
* Verification. Every other candidate pair is decided on the full shingle sets of the whole texts.
* Large groups. Documents with equal shingle sets stand for one another from the start. Within a
  band, documents are compared with a pivot (eight different ones over all bands), which joins a
  large group of copies with few comparisons. Where a band still holds several groups, the documents
  outside its largest group are put into blocks of 512, and every document that shares a band with a
  block is looked up in the block's inverted index. So no link between groups is lost, though no
  list of pairs is ever made, however many documents are almost similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.llm.components import connected_components
from utxoscope.llm.fingerprints import mixed, shingle_set
from utxoscope.llm.selection import only_rows
from utxoscope.llm.storage import stored

SLOTS, BANDS, BAND_SLOTS = 256, 42, 6
BITS = [f"bits_{k}" for k in range(SLOTS // 64)]
#: One number for each of the eight pivot orders: the node whose id differs least from it comes first.
_ORDERS = [int(x) >> 2 for x in mixed(np.arange(1, 9, dtype=np.uint64))]
_STEP = np.uint64(52)


def signature(shingles: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes, 256 values of step and fraction in one integer."""
    best = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    if not len(shingles):
        return best
    stride, first = (shingles >> np.uint64(8)) | np.uint64(1), shingles >> np.uint64(20)
    at_once = max(1, min(SLOTS, 4096 // len(shingles)))
    for begin in range(0, SLOTS, at_once):
        step = np.arange(begin, min(SLOTS, begin + at_once), dtype=np.uint64)[:, None]
        slot = (stride * step + first) & np.uint64(SLOTS - 1)
        value = (step << _STEP) | (mixed(shingles + step * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(12))
        np.minimum.at(best, slot.ravel(), value.ravel())
        if int(best.max() >> _STEP) < begin + at_once:
            break
    return best


def _sketcher(words: int):
    """An Arrow function from texts to set size, 128-bit set fingerprint, signature bits and band keys."""
    numbers = ["n_shingles", "set_a", "set_b", *BITS]
    kind = pa.struct([*((x, pa.int64()) for x in numbers), ("bands", pa.list_(pa.int64()))])
    band = np.arange(BANDS, dtype=np.uint64)

    def sketch(texts: pa.Array) -> pa.Array:
        rows, bands = np.zeros((len(texts), len(numbers)), np.int64), []
        for row, text in zip(rows, texts, strict=True):
            found = shingle_set(text.as_py(), words)
            row[0] = len(found)
            row[1:3] = [mixed(found ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64) for salt in (1, 2)]
            if len(found):
                values = signature(found)
                row[3:] = np.packbits((mixed(values) >> np.uint64(63)).astype(bool)).view(np.int64)
                slots = values[: BANDS * BAND_SLOTS].reshape(BANDS, BAND_SLOTS)
                key = band
                for k in range(BAND_SLOTS):
                    key = mixed(key * np.uint64(0xD6E8FEB86659FD93) + slots[:, k])
                bands.append((key & ~np.uint64(7)) | (band & np.uint64(7)))
        offsets = np.concatenate(([0], np.cumsum(rows[:, 0] > 0))) * BANDS
        keys = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys))
        return pa.StructArray.from_arrays([*(pa.array(rows[:, k].copy()) for k in range(len(numbers))), lists], fields=list(kind))

    return F.arrow_udf(sketch, ", ".join(f"{x} bigint" for x in numbers) + ", bands array<bigint>")


def _verifier(words: int, percent: int):
    """An Arrow function that tells whether two texts' shingle sets are similar enough."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        last, out = (None, np.zeros(0, np.uint64)), []
        for a, b in zip(left, right, strict=True):
            a, b = a.as_py(), b.as_py()
            if b != last[0]:
                last = (b, shingle_set(b, words))
            x, y = shingle_set(a, words), last[1]
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def _block_search(words: int, percent: int):
    """Finds the links between blocks of documents and others.

    Rows come sorted by ``block`` and ``part``, the block's own documents first. These become an
    inverted index from shingles to documents; each later row is compared with all of them at once.
    Links that earlier ones imply are left out, so a row adds one link and joins groups of the block.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets, index = None, [], [], None
        for batch in batches:
            links = []
            for row in zip(*(batch[x] for x in ("block", "part", "guest", "node", "text")), strict=True):
                block, part, guest, node, text = (x.as_py() for x in row)
                if (block, part) != current:
                    current, nodes, sets, index = (block, part), [], [], None
                    group = np.zeros(0, np.int64)
                found = shingle_set(text, words)
                if not guest:
                    nodes.append(node)
                    sets.append(found)
                    continue
                if index is None:
                    sizes, shingles = np.array([len(x) for x in sets]), np.concatenate(sets)
                    order = np.argsort(shingles, kind="stable")
                    index, group = (shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]), np.arange(len(sets))
                low, high = (np.searchsorted(index[0], found, side) for side in ("left", "right"))
                many = high - low
                places = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                common = np.bincount(index[1][places], minlength=len(nodes))
                alike = np.flatnonzero(100 * common >= percent * (len(found) + sizes - common))
                joined, first = np.unique(group[alike], return_index=True)
                links += [(min(node, nodes[k]), max(node, nodes[k])) for k in alike[first] if nodes[k] != node]
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return search


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and signature bits of two sets, struct columns, allow the similarity."""
    unlike = (1 - percent / 100) / 2
    most = SLOTS * unlike + 6 * math.sqrt(SLOTS * unlike * (1 - unlike))
    differing = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in BITS), F.lit(0))
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (differing <= most)


def _pivot_order() -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in _ORDERS]), (F.col("band").bitwiseAND(7) + 1).cast("int"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, first_hash``: the last two are the id and text that stand for the group."""
    sketches = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketcher(words)(F.col("text")).alias("s")).select("doc_id", "text_hash", "s.*")
    )
    same = ["set_a", "set_b", "n_shingles"]
    nodes = stored(
        sketches.where("n_shingles > 0").groupBy(*same)
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("sample"), F.first(F.struct("n_shingles", *BITS)).alias("set"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(
        members.groupBy("band").agg(F.count("*").alias("size"), F.min(F.col("node").bitwiseXOR(_pivot_order())).alias("first")).where("size > 1")
        .select("band", "size", F.col("first").bitwiseXOR(_pivot_order()).alias("pivot"))
    )
    members = stored(members.join(shared, "band"))

    sets = nodes.select("node", "set")
    wanted = members.select("node").distinct().join(nodes, "node").select("node", "set", "sample.*")
    texts = stored(
        docs.select(F.col("doc_id").alias("id"), "text").join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash")))
        .select("node", "set", "text")
    )

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the distinct pairs ``a, b`` that are similar, by their sketches first and then by their whole texts."""
        near = pairs.join(sets.toDF("a", "set_of_a"), "a").join(texts.toDF("b", "set_of_b", "text_b"), "b").where(_may_link("set_of_a", "set_of_b", percent))
        near = near.select("a", "b", "text_b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        return near.where(_verifier(words, percent)(F.col("text_a"), F.col("text_b"))).select("a", "b")

    def pair(x: str, y: str) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    tried = stored(members.where("node <> pivot").select(*pair("node", "pivot")).distinct())
    edges = stored(linked(tried).distinct())
    roots = connected_components(edges)

    placed = members.where("size > 2").join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"))
    unsettled = stored(placed.join(groups.where("groups > 1").select("band", F.col("largest.root").alias("main")), "band"))
    outside = unsettled.where("root <> main")
    # Sorted by a band they are in, so that a block's documents share most of their neighbours.
    dealt = outside.groupBy("node").agg(F.min("band").alias("near")).repartitionByRange("near", "node").sortWithinPartitions("near")
    dealt = stored(dealt.select("node", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    slices = dealt.groupBy("slice").agg(F.count("*").alias("n")).select("slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("before"))
    # One row for each partition of the sort.
    blocks = stored(dealt.join(F.broadcast(slices), "slice").select("node", F.shiftright(F.col("before") + F.col("place"), 9).alias("block")))
    guests = stored(outside.join(blocks, "node").select("band", "block").distinct().join(unsettled.select("band", "node"), "band").select("block", "node").distinct())
    parts = guests.groupBy("block").agg(F.ceil(F.count("*") / 4096).cast("int").alias("parts"))
    own = blocks.join(parts, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("guest"), "node")
    guests = guests.join(parts, "block").select("block", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.lit(True).alias("guest"), "node")
    compared = own.union(guests).join(texts.select("node", "text"), "node").repartition("block", "part").sortWithinPartitions("block", "part", "guest")
    more = stored(compared.select("block", "part", "guest", "node", "text").mapInArrow(_block_search(words, percent), "a bigint, b bigint").distinct())
    if not more.isEmpty():
        roots = connected_components(roots.union(more))

    named = nodes.join(roots, "node", "left").select(*same, "sample", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("sample").alias("first"))
    groups_of_sets = named.join(least, "root").select(*same, "first")
    first = F.when(F.col("n_shingles") > 0, F.struct("first.doc_id", "first.text_hash")).otherwise(F.struct("doc_id", "text_hash"))
    return (
        sketches.select("doc_id", "text_hash", *same).join(groups_of_sets, same, "left")
        .select("doc_id", "text_hash", "n_shingles", first["doc_id"].alias("component_id"), first["text_hash"].alias("first_hash"))
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: one row per row of ``docs`` (``doc_id`` bigint, ``text``).

    Returns ``doc_id, n_shingles, component_id, kept``. ``n_shingles`` is the number of distinct
    runs of ``words`` words (A-Z lower-cased); a shorter text has one, its whole word sequence.
    Documents are linked when ``100 * common >= percent * all``. ``component_id`` is the smallest
    ``doc_id`` of the group and ``kept`` marks it.

    A null text, or one without words, has no shingles and is a group of its own. Repeated rows
    are returned as often as given, in one group. A null ``doc_id`` never names a group that has
    another id. Other columns are ignored; an empty table gives an empty result.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, with all columns, also where ids are missing or repeated."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))
    return only_rows(docs, _grouped(docs, words, percent).where(first).select("doc_id", "text_hash"), F.xxhash64("text"))
