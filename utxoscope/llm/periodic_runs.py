"""Finding and collapsing word sequences that repeat back to back, such as a sentence said over and over.

A run is a longest stretch of words with a smallest period, in which that period fits at least three
times. Comparing a text with itself at every distance takes time with the square of its length.
Instead, each octave of periods (1, 2-3, 4-7, ...) has tiles of its own scale:

* Tiles. Every run with a period in an octave contains a tile boundary of that octave, so a tile only
  has to say, for each period, how far it holds to the left and to the right of its boundary.
  Two Z-functions that start there give this for all periods at once. Tiles are cut only where
  enough words in a row have occurred shortly before, which no run can do without, and they are
  spread over all tasks, however long their document is.
* Stitching. What a tile finds may go on in the next one. Such fragments meet by document and
  period, and are joined where they touch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.llm.storage import stored

SHORTEST, REPEATS = 24, 3
#: Words of texts that are looked at together.
_AT_ONCE = 1 << 20
_MARKED = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("text", pa.string()), ("octave", pa.int64()), ("boundary", pa.int64()), ("first", pa.int64()), ("words", pa.list_(pa.int32()))])
_MARKED_SQL = "doc_id bigint, text_hash bigint, text string, octave bigint, boundary bigint, first bigint, words array<int>"


def tile_width(octave: int) -> int:
    """Distance of the boundaries for periods from ``octave`` up to twice that.

    In a run at least so many words in a row equal the one a period before.
    """
    return max(SHORTEST - 8, (REPEATS - 1) * octave)


def _since_last(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every word the distance to the same word before it in its text, or a very large number."""
    key = text << 32 | codes
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    since = np.full(len(codes), 1 << 60)
    since[order[again + 1]] = order[again + 1] - order[again]
    return since


def _tiles(codes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Tiles that may hold part of a run: place of the text, octave, boundary, first word, and the words' numbers."""
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(counts) - counts
    since, octave = _since_last(codes, text), 1
    while REPEATS * octave <= counts.max(initial=0):
        width = tile_width(octave)
        edges = np.flatnonzero(np.diff((since < 2 * octave).astype(np.int8), prepend=0, append=0))
        for begin, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= width].tolist():
            own = text[begin]
            offset, n = int(starts[own]), int(counts[own])
            for boundary in range(-(-(begin - offset) // width) * width, end - offset, width):
                first = max(0, boundary - width - 2 * octave)
                yield int(own), octave, boundary, first, codes[offset + first : offset + min(n, boundary + width)]
        octave *= 2


def _mark(keep_text: Callable[[str], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each text, with the text itself where it has tiles and else what is kept of it, and one for each tile."""

    def look(ids: list[tuple[int | None, int]], texts: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
        codes = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        rows, tiled = [], set()
        for own, octave, boundary, first, words in _tiles(codes, np.array([len(x) for x in texts])):
            tiled.add(own)
            rows.append((*ids[own], None, octave, boundary, first, words.astype(np.int32)))
        rows += [(*ids[i], text if i in tiled else keep_text(text), -(i in tiled), None, None, None) for i, text in enumerate(b" ".join(x).decode() for x in texts)]
        for at in range(0, len(rows), 1024):
            columns = zip(*rows[at : at + 1024], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind.type) for x, kind in zip(columns, _MARKED, strict=True)], schema=_MARKED)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text_hash, text in zip(*batch.columns, strict=True):
                ids.append((doc_id.as_py(), text_hash.as_py()))
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= _AT_ONCE or len(texts) >= 4096:
                    yield from look(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield from look(ids, texts)

    return mark


def z_function(words: list[int], upto: int) -> list[int]:
    """For each of the first ``upto`` places, how many words from there on equal those from the start."""
    n, z, left, right = len(words), [len(words)], 0, 0
    for i in range(1, min(upto, n)):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z.append(k)
        if i + k > right:
            left, right = i, i + k
    return z + [0] * (upto - len(z))


def _prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return [*found, n] if n > 1 else found


def repeats_at(words: list[int], boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Where words equal the one a period before, around a boundary: the period, and the places from and up to which they do.

    Periods run from ``octave`` up to twice that. A stretch is left out if it is too short for a run and
    does not reach the next boundary, or if a smaller period explains it.
    """
    width, longest = tile_width(octave), 2 * octave - 1
    before = z_function(words[:boundary][::-1], longest + 1)
    after = words[boundary:]
    base = max(0, boundary - longest)
    z = z_function([*after, -1, *words[base:]], len(after) + 1 + boundary - base)
    held = [0] * (longest + 1)
    held[1 : boundary - base + 1] = z[: len(after) : -1]
    for period in range(octave, longest + 1):
        left, right = min(before[period], width), min(held[period], width)
        if left < width and right < width and left + right < max((REPEATS - 1) * period, SHORTEST - period):
            continue
        smaller = (period // p for p in _prime_factors(period))
        if not any(before[d] >= left + period - d and held[d] >= right for d in smaller):
            yield period, boundary - left, boundary + right


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text_hash, octave, boundary, first, words in zip(*batch.columns, strict=True):
            first = first.as_py()
            for period, begin, end in repeats_at(words.as_py(), boundary.as_py() - first, octave.as_py()):
                rows.append((doc_id.as_py(), text_hash.as_py(), period, begin + first, end + first))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], ["doc_id", "text_hash", "period", "begin", "end"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """Runs of each text (``own_id, own_hash, runs``) from fragments that touch or overlap."""
    one = Window.partitionBy("doc_id", "text_hash", "period").orderBy("begin", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    joined = fragments.withColumn("new", (F.col("begin") > F.coalesce(reached, F.lit(-1))).cast("int")).withColumn("stretch", F.sum("new").over(one))
    whole = joined.groupBy("doc_id", "text_hash", "period", "stretch").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    runs = whole.select("doc_id", "text_hash", (F.col("begin") - F.col("period")).alias("start"), "period", (F.col("end") - F.col("begin") + F.col("period")).alias("length"))
    runs = runs.where((F.col("length") >= SHORTEST) & (F.col("length") >= REPEATS * F.col("period")))
    return runs.groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(F.sort_array(F.collect_set(F.struct("start", "period", "length"))).alias("runs"))


def _collapser(keep_text: Callable[[str], str]) -> Callable[[Column, Column], Column]:
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, runs, strict=True):
            words, own = text.as_py().split(" "), own.as_py() or []
            depth = np.zeros(len(words) + 1, np.int64)
            for run in own:
                depth[run["start"] + run["period"]] += 1
                depth[run["start"] + run["length"]] -= 1
            repeated = np.cumsum(depth)[:-1].tolist()
            out.append(keep_text(" ".join(w for w, again in zip(words, repeated, strict=True) if not again)))
        return pa.array(out, pa.string())

    return F.arrow_udf(collapse, "string")


def collapse_runs(docs: DataFrame, keep_text: Callable[[str], str] = str) -> DataFrame:
    """Find the runs of every text and drop their repetitions: one row per row of ``docs`` (``doc_id`` bigint, ``text``).

    Returns ``doc_id, runs, text``. ``runs`` lists ``start, period, length`` in words from 0, by start and
    period. A run is a stretch with smallest period ``period``, at least ``SHORTEST`` words and ``REPEATS``
    periods long, that neither neighbouring word extends. ``text`` has the words that no run
    contains after its first period, joined by one space, or what ``keep_text`` makes of that, so that a
    caller who needs only a digest does not store it.

    Words are separated by spaces and ASCII control white space. A null or empty text has no runs and
    an empty text. Repeated rows are returned as often as given. Other columns are ignored; an
    empty table gives an empty result.
    """
    marked = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(_mark(keep_text), _MARKED_SQL))
    tiles = marked.where("octave > 0").select("doc_id", "text_hash", "octave", "boundary", "first", "words").repartition("doc_id", "octave", "boundary")
    runs = _stitched(tiles.mapInArrow(_solve, "doc_id bigint, text_hash bigint, period bigint, begin bigint, end bigint"))
    texts = marked.where("octave <= 0").select("doc_id", "text_hash", "text", (F.col("octave") < 0).alias("tiled"))
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    plain = texts.where("not tiled").select("doc_id", none.alias("runs"), "text")
    found = texts.where("tiled").join(runs, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")), "left")
    return plain.union(found.select("doc_id", F.coalesce("runs", none), _collapser(keep_text)(F.col("text"), F.col("runs"))))
