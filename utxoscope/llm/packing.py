"""Packing documents into fixed-length training sequences by cutting-stock column generation.

A document longer than a sequence gives full sequences and one remainder. The remainders are the
orders of a cutting-stock problem: lengths are counted in classes, a linear program over patterns
(sets of lengths that fill one sequence) covers the counts with as few sequences as possible, and a
knapsack over the program's prices finds the next pattern worth adding. The solution is rounded to
whole patterns, and the documents of a class, ranked, take the places that the patterns have for it.

Only the histogram and the patterns are solved on one machine; both are bounded by the sequence
length. Tokenizing, ranking and placing run on all documents in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from utxoscope.llm.storage import stored

#: Lengths are counted in steps of so many tokens.
CLASS_WIDTH = 8
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, found once for each word.

    The tokenizer drops white space and never joins what it separates, so a text's ids are those of
    its words in a row. It also parts letters and digits from the marks after them, and takes capitals as
    small letters; so ``Word,`` is found from ``word`` and the comma. Marks in a row may form one
    token, so they are never parted. Words of small letters skip the normalizing steps, which would
    not change them. The table is emptied when it is full,
    which affects speed only.
    """

    full = 600_000
    marks = ",.;:!?%$&#*"

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = Tokenizer.from_str(tokenizer_json)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.marks)
        if stem != word and stem.lower()[-1:].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            plain = word.isalpha() and word == word.lower() and is_normalized("NFC", word)
            ids = np.array((self.letters if plain else self.tokenizer).encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > self.full:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, WordIds] = {}


def _word_ids(tokenizer_json: str) -> WordIds:
    """The worker's own table, which lasts from one task to the next."""
    if tokenizer_json not in _LOADED:
        _LOADED[tokenizer_json] = WordIds(tokenizer_json)
    return _LOADED[tokenizer_json]


def _cutter(tokenizer_json: str, end_id: int, capacity: int, keep_ids: Callable[[bytes], bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenize whole texts, append ``end_id`` and cut the ids into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    doc_id, ids = doc_id.as_py(), words.of(text.as_py() or "") + end
                    rows += [(doc_id, at // 4, len(piece) // 4, len(ids) // 4, keep_ids(piece)) for at in range(0, len(ids), 4 * capacity) for piece in [ids[at : at + 4 * capacity]]]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "start", "length", "doc_tokens", "ids"), r, strict=True)) for r in rows], CUT_SCHEMA)

    return cut


CUT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def _best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of classes 1..room (in units of the room) of highest total price that fits: a knapsack by dynamic programming."""
    worth, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for w in range(1, room + 1):
        values = worth[w - 1 :: -1] + prices[1 : w + 1]
        taken[w] = k = int(values.argmax()) + 1
        worth[w] = values[k - 1]
        if worth[w - 1] >= worth[w]:
            worth[w], taken[w] = worth[w - 1], 0
    pattern, w = np.zeros(room + 1), room
    while w:
        pattern[taken[w]] += 1
        w -= int(taken[w]) or 1
    pattern[0] = 0
    return worth[room], pattern


def patterns_for(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold ``counts[c]`` pieces of every class c.

    ``counts`` has an entry for each length from 0 to the sequence length. Column generation solves
    the linear program; its solution is rounded down, then patterns with the largest rest are used
    once more while pieces for them are left, and the last pieces are placed longest first.
    """
    room, classes = len(counts) - 1, np.flatnonzero(counts)
    if not len(classes):
        return []
    demand = counts[classes].astype(float)
    columns = np.diag(room // classes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    use = demand / np.diag(columns)
    for _ in range(50 * len(classes)):
        prices = np.zeros(room + 1)
        prices[classes] = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = _best_pattern(prices, room)
        if worth <= 1 + 1e-6:
            break
        enter = pattern[classes]
        change = inverse @ enter
        rising = np.flatnonzero(change > 1e-9)
        leave = rising[np.argmin(use[rising] / change[rising])]
        amount = use[leave] / change[leave]
        use -= amount * change
        use[leave] = amount
        row = inverse[leave] / change[leave]
        inverse -= np.outer(change, row)
        inverse[leave] = row
        columns[:, leave] = enter
    use = np.maximum(use, 0)
    left, found = counts.astype(np.int64).copy(), []

    def place(pattern: np.ndarray, times: int) -> None:
        nonlocal left
        left = left - times * pattern
        found.append((pattern, times))

    for k in np.argsort(np.floor(use) - use, kind="stable"):
        pattern = np.zeros(room + 1, np.int64)
        pattern[classes] = np.rint(columns[:, k])
        fit = int((left[pattern > 0] // pattern[pattern > 0]).min()) if pattern.any() else 0
        if times := min(fit, int(use[k] + 1e-6)):
            place(pattern, times)
    for k in np.argsort(np.floor(use) - use, kind="stable"):
        pattern = np.zeros(room + 1, np.int64)
        pattern[classes] = np.rint(columns[:, k])
        if use[k] % 1 > 1e-6 and pattern.any() and (left >= pattern).all():
            place(pattern, 1)
    while left.any():
        pattern, free = np.zeros(room + 1, np.int64), room
        while len(fitting := np.flatnonzero(left[: free + 1] > pattern[: free + 1])):
            pattern[fitting[-1]] += 1
            free -= int(fitting[-1])
        place(pattern, int((left[pattern > 0] // pattern[pattern > 0]).min()))
    return found


def _places(found: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """For each class and pattern: the class, its first rank there, pieces in one sequence, and the first sequence."""
    rows, base, rank = [], 0, {}
    for pattern, times in found:
        for c in np.flatnonzero(pattern):
            rows.append((int(c), rank.get(c, 0), int(pattern[c]), base))
            rank[c] = rank.get(c, 0) + times * int(pattern[c])
        base += times
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 4


def pack_documents(docs: DataFrame, tokenizer: str | Path, end_id: int = 1, capacity: int = 2048, keep_ids: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """Place every token of every text in a sequence: one row per piece of a document.

    ``docs`` has ``doc_id`` (bigint) and ``text``; ``tokenizer`` is the path of a tokenizers file
    that drops white space. A document's ids end with ``end_id``; null and empty texts have only
    that. Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``: the piece covers
    the document's ids from ``start`` and lies at ``offset`` in its sequence, without gaps from 0.
    ``ids`` holds the piece's ids as little-endian 32-bit integers, or what ``keep_ids`` makes of
    them, so that a caller who needs only a digest does not move them. Repeated rows are packed as
    often as given; other columns are ignored; an empty table gives an empty result.
    """
    cut = _cutter(Path(tokenizer).read_text(), end_id, capacity, keep_ids)
    room = -(-capacity // CLASS_WIDTH)
    kind = F.ceil(F.col("length") / CLASS_WIDTH).alias("kind")
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, _PIECES).select("*", kind, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))

    # A piece's rank in its class: those in earlier partitions, then those before it in its own.
    in_part = stored(pieces.groupBy("kind", "part").agg(F.count("*").alias("n")))
    counts = np.zeros(room + 1, np.int64)
    for kind, n in in_part.groupBy("kind").agg(F.sum("n")).collect():
        counts[kind] = n
    kinds, ranks, each, sequences = _places(patterns_for(counts))
    order = kinds << 44 | ranks

    def sequence(kind: pa.Array, rank: pa.Array) -> pa.Array:
        kind, rank = (x.to_numpy().astype(np.int64) for x in (kind, rank))
        at = np.searchsorted(order, kind << 44 | rank, side="right") - 1
        return pa.array(sequences[at] + (rank - ranks[at]) // each[at])

    before = F.sum("n").over(Window.partitionBy("kind").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("kind", "part").orderBy("row")) - 1
    ranked = pieces.join(in_part.select("kind", "part", before.alias("before")), ["kind", "part"]).withColumn("rank", own + F.col("before"))
    placed = ranked.withColumn("sequence_id", F.arrow_udf(sequence, "bigint")(F.col("kind"), F.col("rank")))
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("row")) - F.col("length")
    return placed.select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", offset.alias("offset"))
