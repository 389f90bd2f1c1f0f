"""SimHash fingerprints, Golay-code keys and groups against plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from utxoscope.llm import simhash_dedup
from utxoscope.llm.simhash_dedup import candidate_keys, codewords_near, simhash_duplicates

SCHEMA = "doc_id bigint, text string, print string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "One", "one", "a b", "A  b", "É  x y　z w", "a b c d a b c d a b c d"]
    for _ in range(4):
        words = [f"w{rng.randrange(300)}" for _ in range(400)]
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(400)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts


def found(spark, texts: list[str | None]) -> dict[int, tuple[str, int]]:
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(docs).collect()}


def test_codewords_within_four_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 200)
    code = np.arange(4096, dtype=np.int64) << 11
    code ^= simhash_dedup._remainders(code)
    assert np.bitwise_count(code[1:]).min() == 7
    for word, near in zip(words, codewords_near(words), strict=True):
        distance = np.bitwise_count(code ^ word)
        assert {int(x) for x in near if x >= 0} == set(np.flatnonzero(distance <= 4).tolist())
        assert distance[near[0]] == distance.min() <= 3


def test_any_two_fingerprints_four_bits_apart_share_a_key():
    rng = random.Random(2)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5)))
        row, key = candidate_keys(np.array([a, b], np.uint64))
        assert set(key[row == 0].tolist()) & set(key[row == 1].tolist())


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = {i: (f"{prints[i]:016x}", group) for i, group in plain_groups(prints).items()}
    assert len({x[1] for x in want.values()}) > 8
    assert found(spark, texts) == want
    monkeypatch.setattr(simhash_dedup, "PART", 5)
    assert found(spark, texts) == want


def test_odd_rows(spark):
    rows = [(None, "a b c d e", ""), (7, "a b c d e", ""), (7, "a b c d e", ""), (None, "entirely different words here now", ""), (9, "w " * 300_000, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = simhash_duplicates(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in result.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 9)]
    assert simhash_duplicates(docs.limit(0)).count() == 0
