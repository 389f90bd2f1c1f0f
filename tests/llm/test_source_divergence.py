"""Word use of sources against a plain count of all terms in all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from utxoscope.llm import source_divergence as module
from utxoscope.llm.source_divergence import source_divergence

SCHEMA = "doc_id bigint, lang string, source string, text string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text, _ in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            more = [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            out |= {(lang, s, "pair", item, -v, k) for k, (v, _, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", item, -v, k) for k, (v, _, item) in enumerate(sorted(more)[:top], 1)}
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(31)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("ol", "É", "中", "ｚ", "𝔸x")]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s2", "s3", "", None])
        own = [rng.choice(words[:: 1 + len(source or "")]) for _ in range(rng.randrange(30))]
        text = "".join(w.upper() * (k % 7 == 0) + w + rng.choice([" ", "\n", ", ", "-", " x-", "' ", " ", "3", "\x00", "\x85 "]) for k, w in enumerate(own))
        rows.append((i, lang, source, text, "other"))
    return [*rows, (900, "xx", "empty", None, None), (901, "xx", "short", "few words", ""), (902, "en", "wordless", "12 34 --", ""), (None, "en", "s1", "aol " * 5000, "")]


def test_divergence_matches_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_divergence(rows, 5, 7)
    assert {tuple(r) for r in source_divergence(docs, min_docs=5, top_terms=7).collect()} == want
    assert len({x[3] for x in want}) > 20
    monkeypatch.setattr(module, "SMALL_VOCABULARY", 0)
    assert {tuple(r) for r in source_divergence(docs, min_docs=5, top_terms=7).collect()} == want


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
