"""Exact and near duplicates, components and repeated lines against plain Python on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from utxoscope.llm.components import connected_components
from utxoscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from utxoscope.llm.groups import with_group
from utxoscope.llm.line_dedup import remove_repeated_lines, split_pieces
from utxoscope.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id bigint, text string, band string"


def near_copies() -> dict[int, str | None]:
    """Made-up texts: three originals with many edited copies each, some at the edge of the threshold, and odd rows."""
    rng = random.Random(5)
    texts: dict[int, str | None] = {}
    for base in range(3):
        words = [f"w{rng.randrange(400)}" for _ in range(80)]
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6])):
                copy[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy)
    for odd in (None, "", " \n\t", "one", "ONE", "one two", "One  two", "é", "a b a b a b", "a b"):
        texts[len(texts)] = odd
    return texts


def expected_groups(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies()
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts.items()], SCHEMA)
    for width in (2, 5):
        found = {r.doc_id: r for r in near_duplicates(docs, width).collect()}
        assert {i: r.component_id for i, r in found.items()} == expected_groups(texts, width)
        assert all(r.kept == (i == r.component_id) for i, r in found.items())
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected_groups(texts, 5).values()))


def test_exact_duplicates_over_several_blocks(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab") for _ in range(n)) for n in (0, 1, 7, 8, 9, 64, 100, 1000)] + ["é" * 9, "ab" * 40, "ab" * 40 + "a"]
    rows = [(i, rng.choice([*texts, None]), "other") for i in range(120)]
    found = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA), block_bytes=8).collect()}
    sizes, last = Counter(t or "" for _, t, _ in rows), {t or "": i for i, t, _ in rows}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        text = text or ""
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (last[text], sizes[text], last[text] == i)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_keeps_one_row_of_repeated_rows_and_all_columns(spark):
    rows = [(1, "same", "x"), (2, "same", "y"), (2, "same", "y"), (None, "alone", None), (3, None, "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns
        assert sorted(r.text or "" for r in left.collect()) == ["", "alone", "same"]


def test_dropping_keeps_different_texts_without_an_id_or_under_the_same(spark):
    texts = [" ".join(f"{x}{k}" for k in range(12)) for x in "abcdef"]
    rows = [(None, texts[0], ""), (None, texts[1], ""), (None, texts[1], ""), (7, texts[2], ""), (7, texts[3], ""), (7, texts[4], ""), (9, texts[4], ""), (3, texts[5], ""), (7, texts[5], "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        assert sorted(r.text for r in drop(docs).collect()) == texts
    alike = [(i, f"{texts[0]} {texts[1]} {texts[2]} {end}", "") for i, end in ((None, "x"), (None, "y"), (5, "x"), (5, "z"))]
    assert drop_near_duplicates(spark.createDataFrame(alike, SCHEMA)).count() == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for job in (exact_duplicates, near_duplicates, remove_repeated_lines):
        assert job(docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200)]
    random.Random(1).shuffle(edges)
    roots = connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(7))
    assert {r.node: r.root for r in roots.collect()} == {**{k: 0 for k in range(1, 61)}, **{k: 100 for k in range(101, 160)}, 201: 200}


def test_repeated_passages_stay_at_their_first_place(spark):
    passage = "p1\np2\np3\np4"
    rows = [(1, f"a\n{passage}\nb", ""), (2, f"{passage}\nc", ""), (3, "p1\np2", ""), (4, "\n\n\n\n", ""), (5, "\n\n\n", ""), (6, None, ""), (7, "q\nq\nq\nq\nq", "")]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words=3).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("c", 4), 3: ("p1\np2", 0), 4: ("\n\n\n\n", 0), 5: ("\n\n\n", 0), 6: (None, 0), 7: ("q", 4)}


def test_long_passages_within_lines_and_short_texts_are_found(spark):
    """Made-up sentences; the shared passages have over 50 words."""
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    one, two = f"{words('a', 60)}.", f"{words('b', 30)}. {words('c', 30)}!"
    several = " ".join(f"{words(x, 18)}." for x in "def")
    rows = [
        (1, f"Some text that comes first.\n{one}\nx"), (2, f"y\n{one}\nAnother text that comes after it."),
        (3, f"u\n{two}\nv"), (4, f"w\n{two}\nz"),
        (5, f"This opens the first text here. {several} And this ends it."), (6, f"That opens the second one here. {several} Or that ends it.\nlast"),
        (7, "a whole text"), (8, "a whole text"), (9, "two\nlines"), (10, "two\nlines"), (11, "two\nlines\nmore"),
        (12, "It is by J. R. R. Tolkien."), (13, "Also by J. R. R. Tolkien."),
    ]
    docs = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    changed = {
        2: ("y\nAnother text that comes after it.", 3, 1), 4: ("w\nz", 3, 1), 8: ("", 1, 1), 10: ("", 2, 2),
        6: ("That opens the second one here. Or that ends it.\nlast", 2, 0),
    }
    assert found == {i: (t, t.count("\n") + 1, 0) for i, t in rows} | changed


def test_common_code_stays_whole(spark):
    """Made-up programs that share their closing lines."""
    end = "\n    }\n\n\n}\n\n\nreturn x\n\n"
    rows = [(i, f"def f{i}(x):\n    {{ y{i}{end}g{i}(){end}", "") for i in range(5)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: t for i, t, _ in rows}


def plain_removal(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Every window by its words, the first place of each, and the pieces that later places cover."""
    first, places = {}, []
    for i, text in sorted(texts.items()):
        pieces = split_pieces(text)
        filled = [k for k, x in enumerate(pieces) if x.split()]
        for size in (1, 2, 3):
            for at in range(len(filled) - size + 1):
                own = filled[at : at + size]
                window = tuple(pieces[k].strip() for k in own)
                if sum(len(x.split()) for x in window) >= (1 if len(filled) == size else min_words if size == 3 else 50):
                    places.append((i, range(own[0], own[-1] + 1), window))
                    first[window] = min(first.get(window, (i, own[0])), (i, own[0]))
    covered = {(i, k) for i, span, window in places if first[window] != (i, span[0]) for k in span}
    return {i: [x.strip() for k, x in enumerate(split_pieces(text)) if (i, k) not in covered and x.strip()] for i, text in texts.items()}


def test_removal_matches_comparing_all_windows(spark):
    rng = random.Random(17)
    words = lambda n: " ".join(f"w{rng.randrange(50)}" for _ in range(n))
    shared = [words(rng.choice([1, 2, 5, 30, 60])) + rng.choice(["", ".", "!"]) for _ in range(25)]
    texts = {}
    for i in range(150):
        begin = rng.randrange(25)
        parts = [*(words(rng.randrange(1, 9)) for _ in range(rng.randrange(3))), *shared[begin : begin + rng.randrange(5)], *(words(3) for _ in range(rng.randrange(2)))]
        texts[i] = "".join(x + rng.choice(["\n", "\n", "\n\n", " "]) for x in parts)
    found = remove_repeated_lines(spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA)).collect()
    want = plain_removal(texts, 10)
    assert sum(map(len, want.values())) < sum(len([x for x in split_pieces(t) if x.strip()]) for t in texts.values()) - 100
    for r in found:
        assert " ".join(r.text.split()) == " ".join(" ".join(want[r.doc_id]).split())


def test_rows_of_large_and_small_groups_find_theirs(spark):
    """One group has half of all rows, and most are smaller than the broadcast part."""
    keys = [0] * 3000 + [k for k in range(1, 3001)]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key bigint, place bigint")
    groups = rows.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    found = with_group(rows, groups, ["key"], "n")
    assert found.columns == ["key", "place", "first", "n"]
    assert sorted(tuple(r) for r in found.collect()) == [(k, i, 0 if k == 0 else i, 3000 if k == 0 else 1) for i, k in enumerate(keys)]
    assert with_group(rows.limit(0), groups.limit(0), ["key"], "n").count() == 0
