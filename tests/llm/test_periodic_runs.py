"""Runs of repeated words against a comparison at every distance."""

from __future__ import annotations

import random

from utxoscope.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id bigint, text string, runs string"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, period, length`` of all runs, shortest periods first so that each stretch is named by its smallest one."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        begin = period
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - begin + period >= max(24, 3 * period):
                    found.setdefault((begin - period, i - begin + period), period)
                begin = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_texts() -> list[str]:
    rng = random.Random(21)
    texts = []
    for _ in range(250):
        words: list[str] = []
        for _ in range(rng.randrange(1, 5)):
            words += [rng.choice("abcdefghij") for _ in range(rng.randrange(12))]
            block = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 16, 31, 40, 64]))]
            length = rng.randrange(4 * len(block) + 30)
            words += [block[i % len(block)] for i in range(length)]
        texts.append(" ".join(words))
    texts += [" ".join(rng.choice("ab") for _ in range(300)) for _ in range(30)]
    return texts


def test_runs_match_comparison_at_every_distance(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    want = {i: plain_runs(t.split()) for i, t in enumerate(texts)}
    assert sum(map(len, want.values())) > 300
    assert found == {i: (runs, collapsed(texts[i].split(), runs)) for i, runs in want.items()}


def test_long_and_odd_rows(spark):
    plain = [f"w{i}" for i in range(70_000)]
    long = [*plain, *plain[:20_000], *plain[:20_000], *plain[:20_000], "end"]
    rows = [(1, None), (2, " \n"), (3, "A\ta  A a"), (None, "x " * 30), (None, "y " * 23), (4, "x " * 30), (4, "x " * 30), (5, " ".join(long)), (6, "z " * 50_000), (7, "a　b " * 24)]
    docs = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs, keep_text=lambda t: t[:20]).collect()))
    start = [(0, 1, 30)]
    assert found == [
        (0, [], ("y " * 23)[:20]), (0, start, "x"), (1, [], ""), (2, [], ""), (3, [], "A a A a"), (4, start, "x"), (4, start, "x"),
        (5, [(70_000, 20_000, 60_000)], " ".join(plain)[:20]), (6, [(0, 1, 50_000)], "z"), (7, [(0, 1, 24)], "a　b"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
