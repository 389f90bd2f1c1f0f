"""Formatting conversations for training, with the template as a black box.

A template turns a list of turns into one string; what it writes around them is its own business.
To find each turn in the output, the conversation is rendered turn by turn: what the output of one
more turn adds is that turn's span. If an output does not begin with the one before it, the template
has rewritten history (some drop earlier reasoning, for example), and the turn is reported. Where the
assistant's own words begin and end in a span shows when the turn is rendered once more with another text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.large_string()), ("turn_starts", pa.list_(pa.int64())),
    ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64())), ("rewritten_turns", pa.list_(pa.int64())),
])


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some are there, so that a text holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: ``<|im_start|>role``, the text and ``<|im_end|>``, with control strings inside texts escaped.

    A line break in a role is written as ``<|n|>``.
    """
    return "".join(f"<|im_start|>{escape(role).replace(chr(10), '<|n|>')}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_marked_turn(span: str) -> Turn:
    """Role and text of one turn in the output of :func:`marked_turns`."""
    role, text = span.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").split("\n", 1)
    return unescape(role.replace("<|n|>", "\n")), unescape(text)


def _shared(a: str, b: str, start: int) -> int:
    """Where two strings that agree up to ``start`` first differ."""
    end = min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    return start


def locate_turns(turns: Sequence[Turn], template: Template, learn_from: str = "assistant") -> dict[str, object]:
    """Render a conversation and find in the output where each turn begins and which characters to learn from.

    ``turn_starts`` has an entry for each turn. ``loss_starts`` and ``loss_ends`` bound the text of
    each turn of the role ``learn_from``. ``rewritten_turns`` lists the turns, from 0, that changed
    earlier output; the positions of turns before such a turn refer to a history that is gone, so
    they are moved to where the old and the new output part, and their loss spans are empty.
    """
    before, starts, losses, rewritten = "", [], [], []
    for k, (role, text) in enumerate(turns):
        now = template(turns[: k + 1])
        start = len(before)
        if not now.startswith(before):
            start = _shared(now, before, 0)
            rewritten.append(k)
            starts = [min(x, start) for x in starts]
            losses = [(a, b) if b <= start else (min(a, start), min(a, start)) for a, b in losses]
        starts.append(start)
        if role == learn_from:
            other = "y" if text[:1] == "x" else "x"
            probe = template([*turns[:k], (role, other)])
            head = _shared(now, probe, start if probe.startswith(now[:start]) else 0)
            losses.append((head, max(head, len(now) - (len(probe) - head - 1))))
        before = now
    return {"formatted": before, "turn_starts": starts, "loss_starts": [a for a, _ in losses], "loss_ends": [b for _, b in losses], "rewritten_turns": rewritten}


def format_conversations(turns: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """One formatted training text for every conversation.

    ``turns`` has ``conv_id`` (bigint), ``turn``, ``role`` and ``text``. Returns ``conv_id, n_turns,
    formatted`` and the arrays of :func:`locate_turns`, all positions in code points. Turns are
    ordered by ``turn``, null last, then role and text; a null role or text is empty; repeated rows
    are turns of their own; each row without ``conv_id`` is a conversation of its own. Rows are read in
    order, so a task holds one conversation at a time; rendering takes time with the square of its turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c.as_py(), (r.as_py() or "", t.as_py() or "")) for b in batches for c, r, t in zip(b["conv_id"], b["role"], b["text"], strict=True))
        for (conv_id, _), own in groupby(enumerate(rows), key=lambda x: (x[1][0], x[0] if x[1][0] is None else None)):
            conversation = [turn for _, (_, turn) in own]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "n_turns": len(conversation), **locate_turns(conversation, template, learn_from)}], _FORMATTED)

    turns = turns.select("conv_id", "turn", "role", "text")
    ordered = turns.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    arrays = ", ".join(f"{x} array<bigint>" for x in ("turn_starts", "loss_starts", "loss_ends", "rewritten_turns"))
    # Rows without conv_id need no others, so they stay in the tasks that read them.
    return ordered.union(turns.where("conv_id is null")).mapInArrow(run, f"conv_id bigint, n_turns bigint, formatted string, {arrays}")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what conversations formatted with :func:`marked_turns` say, taken from the output alone.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the SHA-256 of
    role, line break, text and line break of every turn, and the length and SHA-256 of all unescaped
    text to learn from.
    """
    kind = pa.struct([("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())])

    def digests(texts: pa.Array, starts: pa.Array, loss_starts: pa.Array, loss_ends: pa.Array) -> pa.Array:
        out = []
        for text, at, begins, ends in zip(texts, starts, loss_starts, loss_ends, strict=True):
            text, at = text.as_py(), [*at.as_py(), None]
            turns = "".join(f"{role}\n{said}\n" for role, said in (read_marked_turn(text[a:b]) for a, b in zip(at, at[1:], strict=False)))
            learnt = "".join(unescape(text[a:b]) for a, b in zip(begins.as_py(), ends.as_py(), strict=True))
            out.append({"turns_sha256": hashlib.sha256(turns.encode()).hexdigest(), "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest()})
        return pa.array(out, kind)

    found = F.arrow_udf(digests, "turns_sha256 string, loss_chars bigint, loss_sha256 string")(*[F.col(x) for x in ("formatted", "turn_starts", "loss_starts", "loss_ends")])
    return formatted.select("conv_id", "n_turns", F.length("formatted").cast("bigint").alias("formatted_chars"), found.alias("d")).select("conv_id", "n_turns", "d.*", "formatted_chars")
