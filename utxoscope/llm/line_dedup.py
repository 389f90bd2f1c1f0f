"""Removing passages that repeat across documents, found by overlapping windows of lines and sentences.

Lines are broken after sentence ends, so that a passage is also found where it is part of a line.
Every run of three pieces is hashed, if it is more than a few words, and shorter runs if they are long
passages or whole texts. Blank lines are no pieces of a run, so a closing bracket and what is around it
in every program is not a passage. A run that occurs more than once anywhere stays at its first place and is cut at all later ones.
Overlapping windows merge, so a long shared passage goes as a whole. The text of every piece that is
cut remains at an earlier place.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.fingerprints import mixed
from utxoscope.llm.storage import written

#: Runs of one or two pieces count from this many words.
LONG_PASSAGE = 50
#: A sentence end this close to the one before it is more likely an initial or an abbreviation.
SHORTEST_SENTENCE = 20
#: Begins with one set of characters, which is found faster than alternatives.
_ENDS = re.compile(r"""[\n.!?。！？](?:(?<=\n)|(?<=[.!?])[.!?]*["'”’)\]]*[ \t]+(?=\S)|(?<=[。！？])[。！？]*[」』”’）]*(?=\S))""")
_WINDOW = pa.struct([("place", pa.int32()), ("pieces", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])


def split_pieces(text: str) -> list[str]:
    """The sentences and line ends of ``text``; joined they give ``text`` again."""
    starts, last = [0], 0
    for end in _ENDS.finditer(text):
        if end[0] == "\n" or end.start() - last >= SHORTEST_SENTENCE:
            starts.append(end.end())
        last = end.end()
    return [text[a:b] for a, b in zip(starts, [*starts[1:], None], strict=True)]


def _windows(texts: pa.Array, min_words: int) -> pa.Array:
    """Each text's windows: place, number of pieces (with blank ones in between) and 128-bit hash."""
    split = [split_pieces(text.as_py() or "") for text in texts]
    counts = np.array([len(x) for x in split], np.int64)
    pieces = [piece for own in split for piece in own]
    words = np.array([len(x.split()) for x in pieces], np.int64)
    filled = np.flatnonzero(words)
    text = np.repeat(np.arange(len(split)), counts)[filled]
    place = filled - (np.cumsum(counts) - counts)[text]
    words, counts = words[filled], np.bincount(text, minlength=len(split))
    rank = np.arange(len(filled)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = counts[text] - rank
    hashes = np.frombuffer(b"".join([blake2b(pieces[k].strip().encode(), digest_size=16).digest() for k in filled]), np.uint64).reshape(-1, 2)
    rolled, total, starts, sizes, found = np.zeros_like(hashes), np.zeros_like(words), [], [], []
    for size in range(1, min(3, len(filled)) + 1):
        n = len(filled) - size + 1
        rolled = mixed(rolled[:n] * np.uint64(0xD6E8FEB86659FD93) + hashes[size - 1 :] + np.uint64(size))
        total = total[:n] + words[size - 1 :]
        whole_text = (rank[:n] == 0) & (left[:n] == size)
        least = np.where(whole_text, 1, min(min_words, LONG_PASSAGE) if size == 3 else LONG_PASSAGE)
        at = np.flatnonzero((left[:n] >= size) & (total >= least))
        starts.append(at)
        sizes.append(place[at + size - 1] - place[at] + 1)
        found.append(rolled[at])
    starts, sizes = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, sizes))
    found = np.concatenate([np.zeros((0, 2), np.uint64), *found]).view(np.int64)
    order = np.argsort(text[starts], kind="stable")
    columns = [place[starts].astype(np.int32), sizes.astype(np.int32), found[:, 0], found[:, 1]]
    offsets = np.concatenate(([0], np.cumsum(np.bincount(text[starts], minlength=len(split)))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(x[order]) for x in columns], fields=list(_WINDOW)))


def _cut(text: str, windows: list[dict[str, int]]) -> tuple[str, int]:
    """``text`` without the pieces that the windows cover, and how many whole lines went."""
    covered = {w["place"] + k for w in windows for k in range(w["pieces"])}
    lines, line = [], []
    pieces = split_pieces(text)
    for i, piece in enumerate(pieces):
        if i not in covered:
            line.append(piece.removesuffix("\n"))
        if piece.endswith("\n") or i == len(pieces) - 1:
            if line:
                lines.append("".join(line).rstrip(" \t") if i in covered else "".join(line))
            line = []
    return "\n".join(lines), text.count("\n") + 1 - len(lines)


def _without_windows(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """Each text without what its windows cover."""
    cut = [(text.as_py(), 0) if not own.as_py() else _cut(text.as_py(), own.as_py()) for text, own in zip(texts, windows, strict=True)]
    return pa.array([{"text": text, "n_removed": n} for text, n in cut], pa.struct([("text", pa.string()), ("n_removed", pa.int32())]))


def remove_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Cut repeated passages: one row per row of ``docs`` (``doc_id`` bigint, ``text``).

    Returns ``doc_id, text, n_lines, n_removed``, the last being the lines that went as a whole. Lines
    end at ``\\n``; they and their sentences are compared without the white space around them. A
    passage is cut if it has three lines or sentences in a row and ``min_words`` words, or one or two of
    ``LONG_PASSAGE`` words together, or is a whole text. Blank lines do not count, but go with a passage around them. A sentence of which only a part is shared stays.

    The first place of a passage is the one with the smallest ``doc_id``, then the earliest in the
    text. Blank passages, and null or empty texts stay as they are; repeated rows keep the same
    lines. Other columns are ignored.
    """
    at = ["doc_id", "text_hash", "place"]
    found = F.arrow_udf(lambda texts: _windows(texts, min_words), "array<struct<place int, pieces int, a bigint, b bigint>>")(F.col("text"))
    windows = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("found")).select("doc_id", "text_hash", F.inline("found")))
    firsts = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "text_hash")).alias("first")).where("n > 1")
    later = windows.join(firsts, ["a", "b"]).where(~F.struct("doc_id", "place", "text_hash").eqNullSafe(F.col("first")))
    cuts = later.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_set(F.struct("place", "pieces")).alias("windows"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    kept = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    cut = F.arrow_udf(_without_windows, "text string, n_removed int")(F.col("text"), F.col("windows"))
    return (
        kept.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"), cut.alias("cut"))
        .select("doc_id", "cut.text", "n_lines", "cut.n_removed")
    )
