"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight, but no source may be repeated more than a
given number of epochs. What capped sources cannot use is shared among the others by weight until
no target is above its cap. A source then takes all of its documents as often as its target holds
them whole, and for the rest a seeded part of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters between spaces and ASCII control white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_fill(sizes: Sequence[float], weights: Sequence[float], total: float, epochs: float) -> list[float]:
    """Targets by weight that sum to ``total``, or to all caps if that is less; none above ``epochs`` times its size."""
    targets = [0.0] * len(sizes)
    free, left = {i for i, w in enumerate(weights) if w > 0}, total
    while free:
        level = left / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] > epochs * sizes[i]}
        for i in full or free:
            targets[i] = epochs * sizes[i] if full else level * weights[i]
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def _order(seed: int) -> Column:
    """A document's place in its source, from 0 to 2**63; the text tells documents without an id apart."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _recipe(docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float, epochs: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The measured documents, and for each source its targets and which of its documents are taken once more."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _order(seed).alias("key")))
    spread = F.shiftright("key", 52).alias("slice")
    slices = stored(sizes.groupBy("source", spread).agg(F.sum("size").alias("words")))
    totals = sorted(slices.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sources, words = [r[0] for r in totals], [r[1] for r in totals]
    targets = water_fill(words, list(weigh(sources)), share * sum(words), epochs)
    whole = [min(epochs, int(t // w)) if w else 0 for t, w in zip(targets, words, strict=True)]
    recipe = docs.sparkSession.createDataFrame(
        [(s, w, float(t), n, float(t - n * w)) for s, w, t, n in zip(sources, words, targets, whole, strict=True)],
        "name string, source_size bigint, target double, whole int, part double",
    )

    # The slice of the order in which a source's part ends, and then the last document of the part.
    by_slice = Window.partitionBy("source").orderBy("slice")
    reached = slices.withColumn("upto", F.sum("words").over(by_slice)).join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name"))).where("upto > part")
    ends = reached.groupBy("name", "part").agg(F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"))).alias("end")).select("name", "part", "end.*")
    within = Window.partitionBy("source").orderBy("key", "doc_id")
    last = (
        sizes.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("key", 52) == F.col("slice")))
        .withColumn("upto", F.col("before") + F.sum("size").over(within))
    )
    low = F.shiftleft(F.col("slice"), 52)
    fits = F.col("upto") <= F.col("part")
    cuts = last.groupBy("name", "part", "slice", "before").agg(F.max(F.when(fits, F.col("key"))).alias("key"), F.max(F.when(fits, F.col("upto"))).alias("upto"))
    cuts = stored(cuts.select("name", F.coalesce("key", low - 1).alias("cut"), (F.col("part") - F.coalesce("upto", "before")).alias("gap")))
    miss = F.abs(F.col("size") - F.col("gap"))
    # Rows with the same key are taken together, so their words count together.
    extra = (
        sizes.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("name"))).where((F.col("key") > F.col("cut")) & (miss < F.col("gap")))
        .groupBy("name", "gap", "key").agg(F.sum("size").alias("size")).where(miss < F.col("gap"))
        .groupBy("name").agg(F.min(F.struct(miss.alias("miss"), "key")).alias("best")).select(F.col("name").alias("extra_name"), F.col("best.key").alias("extra"))
    )
    return sizes, recipe.join(cuts.select(F.col("name").alias("cut_name"), "cut"), F.col("name").eqNullSafe(F.col("cut_name")), "left").join(extra, F.col("name").eqNullSafe(F.col("extra_name")), "left")


def _times(epochs: int, key: Column) -> Column:
    """How often the recipe of its source takes a document."""
    once_more = F.coalesce(key <= F.col("cut"), F.lit(False)) | F.coalesce(key == F.col("extra"), F.lit(False))
    return F.least(F.col("whole") + once_more.cast("int"), F.lit(epochs))


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.5, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """How often a mix takes each document: one row per row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weigh`` gets the sources by code point, null last, and returns their weights; a source is an
    entry of the mixture's recipe, so their number fits on one machine. The mix has ``share`` times
    the words of ``docs``. Returns ``doc_id, size, source, source_size, target, times, taken``:
    ``size`` in words, the source's words and target, the repetitions and the words they amount to.

    The part of an epoch is a prefix of the source in an order set by ``seed``, ``doc_id`` and
    ``text``, so reruns agree, plus the one further document that brings the source nearest to its target. A
    null text has size 0; a null source is a source like others; repeated rows are taken together.
    Other columns are ignored. An empty table gives an empty result.
    """
    sizes, recipe = _recipe(docs, weigh, share, epochs, seed)
    times = _times(epochs, F.col("key"))
    return (
        sizes.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))
    )


def mixed_documents(
    docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.5, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as :func:`mix_sources` takes it."""
    recipe = _recipe(docs, weigh, share, epochs, seed)[1]
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own_source"), _order(seed).alias("key"))
    taken = rows.join(F.broadcast(recipe), F.col("own_source").eqNullSafe(F.col("name"))).withColumn("times", _times(epochs, F.col("key"))).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
