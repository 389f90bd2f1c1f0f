"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A text's fingerprint has 64 bits; each is the majority vote of that bit over the hashes of all its
word shingles. Two texts are linked when their fingerprints differ in few bits, and a group is
everything reachable over links.

* Segments. A fingerprint is cut into three segments. If two fingerprints differ in at most four
  bits, then two of their segments differ in at most two bits together: one is intact and the other
  has up to two errors, or both have one.
* Codewords. A segment is read as a word of the binary Golay code, in which every 23-bit word lies
  within three bits of exactly one codeword. Its keys are the numbers of all codewords within four
  bits, one or six of them. Two words at most two bits apart have a word between them, so the
  codeword nearest to that is a key of both. Words one bit apart differ in parity, so there it is
  enough that even words give only their nearest codeword.
* Join. An intact segment with a codeword of another, or the codewords of two segments, make a key.
  Fingerprints that share one are compared in full, so a key proposes links but never decides one.
* Large groups. Equal fingerprints stand for one another from the start. Fingerprints that share a
  key are only joined into groups, not listed as pairs. Where very many share one, they are dealt
  into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.components import connected_components
from utxoscope.llm.storage import stored

MAX_BITS = 4
#: First bit and width of each segment.
SEGMENTS = [(0, 21), (21, 21), (42, 22)]
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code.
_GENERATOR = 0b101011100011
#: Fingerprints under one key that are compared in one piece.
PART = 4096


def _remainders(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (_GENERATOR << (bit - 11))
    return words


def _corrections() -> np.ndarray:
    """For each remainder, the error patterns of at most four bits that explain it: the lightest first, -1 where there is none."""
    found = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, rest in zip(patterns.tolist(), _remainders(patterns).tolist(), strict=True):
            found[rest, filled[rest]] = pattern
            filled[rest] += 1
    return found


_CORRECTIONS = _corrections()


def codewords_near(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the numbers of all codewords within four bits, the nearest first; -1 fills up to six."""
    patterns = _CORRECTIONS[_remainders(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints: the place of the fingerprint in the array, and the key.

    Any two fingerprints that differ in at most ``MAX_BITS`` bits have a key in common.
    """
    segments = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [codewords_near(x) for x in segments]
    alone = [x.copy() for x in near]
    for words, own in zip(segments, alone, strict=True):
        own[np.bitwise_count(words) % 2 == 0, 1:] = -1
    rows, keys = [], []

    def add(kind: int, first: np.ndarray, second: np.ndarray) -> None:
        row, a, b = np.nonzero((first[:, :, None] >= 0) & (second[:, None, :] >= 0))
        rows.append(row)
        keys.append(kind << 40 | first[row, a] << 12 | second[row, b])

    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        add(kind, segments[i][:, None], near[j])
    for kind, (i, j) in enumerate(combinations(range(3), 2), 6):
        add(kind, alone[i], alone[j])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a whole text: bit b is 1 if it is 1 in over half of the XXH64 hashes of its shingles.

    Shingles are runs of ``words`` words joined by a space, A-Z lower-cased, repeats included. A text
    with fewer words has one shingle, its whole word sequence; one without words has fingerprint 0.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    width = min(words, len(own))
    starts = np.concatenate(([0], ends[: len(own) - width] + 1)).tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """:func:`fingerprint` of a column, as a signed 64-bit number."""
    return F.arrow_udf(lambda texts: pa.array(np.array([fingerprint(x.as_py(), words) for x in texts], np.uint64).view(np.int64)), "bigint")(text)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 4096):
            prints = batch.column(0).slice(begin, 4096).to_numpy()
            row, key = candidate_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], ["key", "print"])


def _links_within(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the distinct fingerprints into the groups they form; a member that is reached is not compared again."""
    left = prints.view(np.uint64)
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            own = waiting.pop()
            close = np.bitwise_count(left ^ own) <= MAX_BITS
            if close.any():
                yield from ((int(own.astype(np.int64)), int(x)) for x in left[close].astype(np.int64))
                waiting += list(left[close])
                left = left[~close]


def _links(rows: np.ndarray) -> pa.RecordBatch:
    """Links among the rows ``key, low, high, print`` of whole groups; the first three name the group."""
    cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
    starts, sizes = np.concatenate(([0], cuts)), np.diff(cuts, prepend=0, append=len(rows))
    pairs = starts[sizes == 2]
    a, b = rows[pairs, 3], rows[pairs + 1, 3]
    close = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS
    more = [link for at in np.flatnonzero(sizes > 2) for link in _links_within(rows[starts[at] : starts[at] + sizes[at], 3].copy())]
    more = np.array(more, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate((x[close], more[:, k]))) for k, x in enumerate((a, b))], ["a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each group; groups come one after another, and the last of a batch waits for the next."""
    held = np.zeros((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([batch[x].to_numpy() for x in ("key", "low", "high", "print")], axis=1)])
        other = np.flatnonzero((rows[:, :3] != rows[-1:, :3]).any(axis=1))
        whole = int(other[-1]) + 1 if len(other) else 0
        if whole:
            yield _links(rows[:whole])
        held = rows[whole:]
    if len(held):
        yield _links(held)


def simhash_duplicates(docs: DataFrame, words: int = 4) -> DataFrame:
    """Group near-duplicate documents: one row per row of ``docs`` (``doc_id`` bigint, ``text``).

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as 16 lowercase hex digits, and the
    smallest ``doc_id`` of the group. Fingerprints link at ``MAX_BITS`` or fewer differing bits.

    Null texts and texts without words have fingerprint 0 and are linked like any other. Repeated
    rows are returned as often as given. A null ``doc_id`` names a group only where no row of it has
    another. Other columns are ignored; an empty table gives an empty result.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("print")))
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    keyed = distinct.select("print").mapInArrow(_keyed, "key bigint, print bigint")
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PART).select("key", F.ceil(F.col("n") / PART).alias("parts"))
    dealt = keyed.join(crowded, "key", "left").select("key", "print", F.coalesce("parts", F.lit(1)).alias("parts"))
    own = F.pmod(F.xxhash64("print"), "parts")
    # Each part meets every other one and itself.
    met = dealt.select("key", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    met = met.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    groups = met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    roots = connected_components(groups.mapInArrow(_compare, "a bigint, b bigint"))

    named = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    names = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return marked.join(names, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
