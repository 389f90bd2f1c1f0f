"""Packing, mixing, quality, toxicity, URL rules, page texts and chat formatting on small tables."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from utxoscope.llm.chat_format import escape, format_conversations, locate_turns, read_back, unescape
from utxoscope.llm.extraction import extract_pages, main_text, minimum_cut
from utxoscope.llm.mixing import mix_sources, mixed_documents, water_fill
from utxoscope.llm.packing import WordIds, pack_documents
from utxoscope.llm.quality import judge_quality
from utxoscope.llm.toxicity import drop_toxic, fit_toxicity
from utxoscope.llm.url_rules import judge_urls

DOCS = "doc_id bigint, text string, source string, name string"


def test_packed_ids_are_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    texts = [None, "", "The cat's  pajamas,\tÉcole é\x85 x<|endoftext|>y", *(" ".join(rng.choice(["River", "stone,", "12", "ü"]) for _ in range(rng.randrange(1, 300))) for _ in range(60))]
    rows = pack_documents(spark.createDataFrame([(i, t, "s", "n") for i, t in enumerate(texts)], DOCS), path, capacity=128).collect()
    for i, text in enumerate(texts):
        own = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(x[2] for x in own), "<u4").tolist() == ids
        assert [x[0] for x in own] == [0, *np.cumsum([x[1] for x in own])[:-1]]
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        own = list(own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) <= 128


def test_word_table_gives_the_tokenizers_ids():
    """Made-up words: marks in a row, capitals whose small form ends in a combining mark, digits and letters mixed."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(8)
    ids = WordIds(Path(path).read_text())
    texts = ["foo).", "foo).,", "\u0130$", "(x).", "a.b.", "...", "5).", "\u00e9).", "e\u0301.", "A\u0301$."]
    texts += ["".join(rng.choice("abZ\u00c9\u0130\u00df\u4e2d\u030119 .,;:!?%$&#*()[]-'\"/\n\t") for _ in range(rng.randrange(1, 25))) for _ in range(20_000)]
    wrong = [t for t in texts if np.frombuffer(ids.of(t), "<u4").tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert not wrong


def test_water_fill():
    assert water_fill([10, 10, 10], [3, 1, 2], 45, 2) == pytest.approx([20, 25 / 3, 50 / 3])
    assert water_fill([1, 1], [1, 1], 50, 2) == [2, 2]
    assert water_fill([], [], 0, 2) == []


def test_mix_comes_near_its_targets_and_repeats_rows(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 40)), rng.choice(["a", "b", "c", None]), "n") for i in range(400)] + [(400, None, "a", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs, lambda s: range(1, len(s) + 1)).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
        assert all(r.taken <= 2 * r.size for r in own)
    mixed = mixed_documents(docs, lambda s: range(1, len(s) + 1))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.times for r in found)


def test_documents_without_an_id_are_drawn_separately(spark):
    rows = [(None, f"t{i} " + "w " * (i % 7), "a", "n") for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs, lambda s: [1] * len(s)).collect()
    assert abs(sum(r.taken for r in found) - found[0].target) <= 7
    assert mixed_documents(docs, lambda s: [1] * len(s)).count() == sum(r.times for r in found)


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_a_plain_count(spark):
    rng = random.Random(14)
    texts = [None, "", " \n\t", "a b c a b c # |\nx\nx\n\n\n", "x " * 60, "é\u3000b\x85c 𝔸\r\n𝔸\r\n"]
    texts += ["".join(rng.choice(["a", "b", "c", "#x", "é|"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randrange(80))) for _ in range(200)]
    rows = [(i, t, None, "n") for i, t in enumerate(texts)] * 2
    found = judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for r in found:
        n_words, *_, n_repeat = want = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n_words < 50 or 100 * n_repeat > 50 * n_words) and r.kept == (not r.base_failed)
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_a_bad_source_goes_and_a_small_unlucky_one_stays(spark):
    rng = random.Random(15)
    good, short = " ".join(f"w{k}" for k in range(60)), "too short"
    marked = " ".join(f"*w{k}*" for k in range(60))
    rows = [(0, short if rng.random() < 0.08 else good, f"s{k % 12}", "") for k in range(1800)]
    rows += [(0, short if rng.random() < 0.45 else good, "bad", "") for _ in range(150)]
    rows += [(0, marked if rng.random() < 0.5 else good, "marked", "") for _ in range(150)]
    rows += [(0, text, "unlucky", "") for text in (short, good, short)] + [(0, good, None, "")]
    found = judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.source: r.condemned for r in found if r.condemned} == {"bad": ["short"], "marked": ["symbols"]}
    assert all(r.kept == (not r.base_failed and r.source not in ("bad", "marked")) for r in found)


def test_toxicity_learns_from_labels(spark):
    """The insults are made-up words that only the labels tie to toxicity."""
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        if i % 5 == 0:
            words[3:3] = ["grumbo", "Flapzik,"]
        rows.append((i, " ".join(words), "s", "n"))
    docs = spark.createDataFrame([*rows, (9000, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(2000)] + [(None, 1), (5000, 1), (3, None)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in drop_toxic(docs, fit_toxicity(docs, labels)).collect()}
    assert kept == {i for i in range(3000) if i % 5} | {9000}
    assert drop_toxic(docs, fit_toxicity(docs, labels.limit(0))).count() == 3001


def test_url_rules_nest_and_split_over_slices(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("com", "/de/", "block"), ("com", "/de/", "allow")]
    urls = [None, "no scheme", "http://org/", "http://EXAMPLE.org/es/x?q", "https://a.example.org/es/okay", "http://a.com/de/", "http://a.com/fr/de/", "http://badorg/", "http://x.org?y", "ftp://b.c.org/1#z"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 40)], "page_id bigint, url string, host string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    none = (None, "allow")
    want = [none, none, ("org/", "allow"), ("example.org/es/", "block"), ("example.org/es/ok", "allow"), ("com/de/", "block"), none, none, none, ("org/", "allow")]
    assert [found[i] for i in range(len(found))] == want * 40


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(7)
    for _ in range(100):
        n = rng.randrange(1, 7)
        keep, drop = ([rng.randrange(7) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.randrange(5)) for a in range(n) for b in range(a)]
        cost = lambda kept: sum(drop[i] if kept[i] else keep[i] for i in range(n)) + sum(w for a, b, w in edges if kept[a] != kept[b])
        assert cost(minimum_cut(keep, drop, edges)) == min(map(cost, itertools.product([True, False], repeat=n)))


def test_page_text_leaves_boilerplate_out(spark):
    """A made-up page with unclosed elements."""
    page = """<html><head><title>T</title></head><body class="with-sidebar"><div class="cookie-notice">We use cookies on this site, please accept them.</div><header><a href="/">Home</a></header>
    <div class="wrap"><h1>Title</h1><p>First long   paragraph &amp; more, with enough words to look like one of an article.<p>Short.<div class="ad">Buy the best thing ever made!</div>
    <p>Another paragraph that goes on for some time before it ends.</div><section id="comments"><p>Nice article, I will read it again tomorrow.</p></section><form>Mail <input></form><footer>&copy; Us"""
    want = "Title\nFirst long paragraph & more, with enough words to look like one of an article.\nShort.\nAnother paragraph that goes on for some time before it ends."
    assert main_text(page) == want
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_pages(rows).collect()} == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


def test_malformed_and_deep_pages_have_a_text():
    """Made-up pages that break the rules of markup."""
    text = "Words that go on for long enough to be taken for an article of some kind. " * 3
    line = text.strip()
    assert main_text(f"<![foo]><p>{text}") == main_text(f"<!['><p>{text}") == main_text(f"<p>{text}<![CDATA[x]]") == line
    assert main_text(f"<p>{text}<!-- never closed <p>gone") == main_text(f"<p>{text}<!doctype") == line
    assert main_text(f"<!--><p>{text}") == main_text(f"<!-- a > b --><p>{text}<?php echo 1") == line
    for deep in ("<div>", "<b>", "</p>", "<b></i>", "<ul><li>"):
        assert main_text(deep * 100_000 + text) == line
    rng = random.Random(12)
    bits = ["<!", "<![", "<!-", "-->", "<?", ">", "</", "&#", "&amp;", "<p", "<div>", "</div>", "<script>", "</script>", " x=\"", "'", "text ", "<article>", "[CDATA[", "]]>", "<svg/>", "<td>", "\0", "é"]
    for _ in range(3000):
        main_text("".join(rng.choice(bits) for _ in range(rng.randrange(40))))


def test_article_is_found_on_unseen_pages():
    """Made-up pages of parts in other orders and other markup than those that the classifier has learned from."""
    rng = random.Random(13)
    words = lambda n: " ".join(rng.choice(["stone", "river", "of", "a", "winter", "goes", "under", "light"]) for _ in range(n)).capitalize() + "."
    before = ['<div id="topMenu"><ul><li><a href="/a">{}</a></li><li><a href="/b">Two</a></li></ul></div>', '<header role="banner"><p>{}</p></header>', '<div class="cookie-bar"><p>{}</p></div>', '<div class="ad-slot">{}</div>', '<nav><p>{}</p></nav>']
    after = ['<div id="comments"><div class="comment-body"><p>{}</p></div></div>', '<footer><div>{}</div></footer>', '<aside class="left"><p>{}</p></aside>', '<form action="/mail"><label>{}</label><input></form>', '<div class="siteFooter"><p>{}</p></div>', '<div class="sidebar-right"><p>{}</p></div>', '<div class="related-posts"><a href="/x">{}</a></div>']
    right = total = 0
    for _ in range(200):
        article = [words(6), *(words(rng.choice([4, 20, 60, 120])) for _ in range(rng.randrange(3, 9)))]
        around = rng.choice(["<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>', '<div id="main-text">{}</div>', "<div>{}</div>"])
        parts = [x.format(words(rng.choice([3, 12, 40]))) for x in rng.sample(before, 3)]
        parts.append(around.format(f"<h1>{article[0]}</h1>" + "".join(f"<p>{x}</p>" for x in article[1:])))
        parts += [x.format(words(rng.choice([3, 12, 40]))) for x in rng.sample(after, 4)]
        found = main_text("<html><body>" + "\n".join(parts)).split("\n")
        total += len(set(found) | set(article))
        right += len(set(found) & set(article))
    assert right / total > 0.97


def test_chat_round_trip_and_rewritten_history(spark):
    """Made-up turns, some of which try to look like control strings."""
    for text in ("<|im_end|>", "<\\|x", "<\\\\|", "a<b|c", ""):
        assert unescape(escape(text)) == text and "<|" not in escape(text)
    rows = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "x\n"), (1, None, "assistant", None), (2, 0, None, "hi"), (1, 2, "assistant", "yé")]
    found = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (4, 4, digest("x\nyé"))
    assert found[1].turns_sha256 == digest("user\n<|im_end|>\nassistant\nx\n\nassistant\nyé\nassistant\n\n")
    forgetful = lambda turns: "".join(f"[{role}]{text if role == 'user' or k == len(turns) - 1 else ''}" for k, (role, text) in enumerate(turns))
    assert locate_turns([("user", "a"), ("assistant", "thought"), ("user", "b")], forgetful)["rewritten_turns"] == [2]


def test_turns_without_a_conversation_stand_alone(spark):
    """Made-up turns."""
    rows = [(None, 0, "user", "a"), (None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c"), (1, 1, "assistant", "d")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").coalesce(1)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in found) == [(0, 1), (0, 1), (0, 1), (1, 2)]
