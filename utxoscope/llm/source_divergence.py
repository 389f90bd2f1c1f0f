"""How differently the sources of a language use words.

Every source, and every language as a whole, is a distribution over the language's common terms. Two
tables come of it: how far the sources of a language are from one another, and which terms each
source uses more than its language does.

Terms are found by chunk factorization. Documents are cut at white space only, which is cheap, and
equal chunks are counted together. Each chunk that occurs anywhere is then split into its terms once,
and its counts are joined to these. So the work of finding terms follows the vocabulary, not the text.

A document counts once for a term. Where two of its chunks have a term in common, such as ``well``
and ``well-known``, one document is taken off again for that term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.llm.storage import stored, written

#: Runs of letters; every character beyond ASCII counts as one.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_OTHERS = "".join(chr(b) for b in range(128) if not chr(b).isalpha())
_BREAK = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"
#: Text that is counted together, in bytes.
_BLOCK = 12 << 20
#: A vocabulary of up to so many terms is sent to every executor; a larger one is joined by a shuffle.
SMALL_VOCABULARY = 200_000
#: All probabilities are parts of this number.
WHOLE = 1_000_000_000
#: Counted for every term in addition to its occurrences.
SMOOTHING = 5


def _overlaps(chunks: pa.Array, code: np.ndarray, doc: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms that documents have in several chunks: the terms, and for each case its term, document and number of further chunks.

    ``code`` and ``doc`` are the distinct pairs of chunk and document. A chunk of one term is that term.
    """
    joined = np.flatnonzero(pc.match_substring_regex(chunks, _BREAK).to_numpy(zero_copy_only=False))
    split = [sorted(set(re.findall(TERM, chunk))) for chunk in chunks.take(pa.array(joined)).to_pylist()]
    sizes = np.zeros(len(chunks), np.int64)
    sizes[joined] = [len(x) for x in split]
    found = pa.array([term for own in split for term in own], pa.string()).dictionary_encode()
    terms, numbers = found.dictionary, found.indices.to_numpy()
    first = np.cumsum(sizes) - sizes

    many = sizes[code]
    place = np.arange(many.sum()) + np.repeat(first[code] - np.cumsum(many) + many, many)
    alone = pc.index_in(chunks, value_set=terms).fill_null(-1).to_numpy()[code]
    pairs = np.concatenate([numbers[place].astype(np.int64) << 32 | np.repeat(doc, many), (alone.astype(np.int64) << 32 | doc)[(alone >= 0) & (many == 0)]])
    pairs, times = np.unique(pairs, return_counts=True)
    pairs, times = pairs[times > 1], times[times > 1]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF, times - 1


def _counted(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """For every chunk and group of the block's documents: its occurrences, and the documents that have it."""
    groups = block.select(["lang", "source"]).append_column("row", pa.array(np.arange(len(block)))).sort_by([("lang", "ascending"), ("source", "ascending")])
    lang, source = (groups[x].combine_chunks() for x in ("lang", "source"))
    new = np.ones(len(block), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1])).to_numpy(zero_copy_only=False)
    group = np.cumsum(new) - 1
    names = pa.array(np.flatnonzero(new))
    texts = block["text"].combine_chunks().take(groups["row"].combine_chunks())

    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    found = pc.ascii_trim(lists.flatten(), characters=_OTHERS).dictionary_encode()
    chunks = found.dictionary
    doc = np.repeat(np.arange(len(block)), pc.list_value_length(lists).to_numpy())
    pairs = found.indices.to_numpy().astype(np.int64) << 32 | doc
    pairs.sort()
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    code, doc, times = pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, np.diff(starts, append=len(pairs))
    terms, shared, shared_doc, further = _overlaps(chunks, code, doc)

    def rows(words: pa.Array, code: np.ndarray, doc: np.ndarray, n: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        own = group[doc]
        at = np.flatnonzero((np.diff(code, prepend=-1) != 0) | (np.diff(own, prepend=-1) != 0))
        if len(at):
            n, docs, code, name = np.add.reduceat(n, at), np.add.reduceat(docs, at), code[at], names.take(pa.array(own[at]))
            table = pa.table({"chunk": words.take(pa.array(code)), "lang": lang.take(name), "source": source.take(name), "n": pa.array(n), "docs": pa.array(docs)})
            yield from table.filter(pc.not_equal(table["chunk"], "")).to_batches(max_chunksize=1 << 15)

    yield from rows(chunks, code, doc, times, np.ones_like(times))
    yield from rows(terms, shared, shared_doc, np.zeros_like(further), -further)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            held.append(batch.slice(begin, 500))
            size += held[-1].nbytes
            if size >= _BLOCK:
                yield from _counted(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield from _counted(pa.Table.from_batches(held))


def _chunk_terms(docs: DataFrame) -> DataFrame:
    """One row for each distinct chunk: its terms, each with how often the chunk has it, and the chunk's counts by language and source."""
    counted = docs.mapInArrow(_count_chunks, "chunk string, lang string, source string, n bigint, docs bigint").repartition("chunk")
    sums = counted.groupBy("chunk", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    chunks = sums.groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "n", "docs")).alias("counts"))
    split = chunks.select("counts", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)).alias("all"))
    times = lambda term: F.size(F.filter("all", lambda x: x == term))
    return written(split.select(F.transform(F.array_distinct("all"), lambda term: F.struct(term.alias("term"), times(term).alias("times"))).alias("terms"), "counts"))


def term_counts(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """Occurrences of every common term in each source that has it: ``lang, source, term, n``.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. A term is common in a language if
    at least ``min_docs`` of its documents have it.
    """
    chunks = _chunk_terms(docs.select("lang", "source", "text"))
    rows = chunks.select("terms", F.inline("counts")).select(F.inline("terms"), "lang", "source", "n", "docs")
    common = stored(rows.groupBy("lang", "term").agg(F.sum("docs").alias("in_docs")).where(F.col("in_docs") >= min_docs).select("lang", "term"))
    if common.count() <= SMALL_VOCABULARY:
        common = F.broadcast(common)
    return rows.join(common, ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum(F.col("n") * F.col("times")).alias("n"))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed probability of a term with ``n`` of ``total`` occurrences, in parts of ``WHOLE``; exact for counts of any size."""
    return F.expr(f"1 + (CAST({WHOLE} AS DECIMAL(10, 0)) * ({n} + {SMOOTHING})) DIV ({total} + {SMOOTHING} * {terms})")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of differences between the sources of a language, over the terms of a piece of the table.

    A row has the shares of one term in the sources that use it (``places``, ``shares``), and ``unused``,
    the share of an absent term in each source of the language.
    """
    for batch in batches:
        rows = [x.to_pylist() for x in batch.columns]
        for lang in dict.fromkeys(rows[0]):
            own = [k for k, x in enumerate(rows[0]) if x == lang]
            unused = np.array(rows[1][own[0]], np.int64)
            step = max(1, (1 << 22) // len(unused))
            for at in range(0, len(own), step):
                part = own[at : at + step]
                shares = np.array([rows[1][k] for k in part], np.int64)
                for row, k in enumerate(part):
                    shares[row, rows[2][k]] = rows[3][k]
                for a in range(len(unused) - 1):
                    values = np.abs(shares[:, a + 1 :] - shares[:, a : a + 1]).sum(axis=0)
                    others = np.arange(a + 1, len(unused))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(others), pa.string()), pa.array(np.full(len(others), a)), pa.array(others), pa.array(values)], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the word use of all sources of each language (``lang``, ``source``, ``text`` of ``docs``).

    Returns ``lang, source, part, item, value, rank``. For part ``pair``, ``item`` is each other source of
    the language and ``value`` the sum of the differences between their shares of all common terms. For part
    ``term``, ``item`` is a term that the source uses more than its language, and ``value`` by how much; only
    the ``top_terms`` first are returned. Shares are in parts of ``WHOLE``. Ranks go by value, then by item.

    Terms are runs of letters, A-Z lower-cased; they are common if ``min_docs`` documents of the language
    have them. Null languages, sources and texts count as empty ones. A source without terms, or in a
    language without common terms, still has its pairs. Repeated rows count as often as given. Other columns
    are ignored; an empty table gives an empty result. A language's sources are compared with each other,
    so their number must fit a table of its square.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = stored(term_counts(docs, min_docs))
    by_term = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n")))
    langs = by_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("all_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.select("lang", "source", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"), "terms", "all_total", place.alias("place")))

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    more = shares.join(by_term, ["lang", "term"]).withColumn("value", F.col("share") - _share("all_n", "all_total", "terms")).where("value > 0")
    terms = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    unused = groups.withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0))
    unused = unused.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "unused"))).alias("x")).select("lang", F.col("x.unused").alias("unused"))
    used = shares.groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("share").alias("shares"))
    none = F.array().cast("array<int>"), F.array().cast("array<bigint>")
    # A row without differences, so that every pair of sources is there.
    same = unused.select("lang", F.transform("unused", lambda _: F.lit(0).cast("bigint")).alias("unused"), none[0].alias("places"), none[1].alias("shares"))
    compared = used.join(unused, "lang").select("lang", "unused", "places", "shares").union(same)
    sums = compared.mapInArrow(_distances, "lang string, a bigint, b bigint, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = groups.select("lang", F.col("place").cast("bigint").alias("place"), "source")
    pairs = both.join(names.withColumnsRenamed({"place": "a"}), ["lang", "a"]).join(names.withColumnsRenamed({"place": "b", "source": "item"}), ["lang", "b"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))
