"""Quality rules for documents, and verdicts on whole sources drawn from them.

Each text is measured on its own (length, symbols, repeated lines, repeated word runs) and fails
when it is very short or mostly repetition. How often the documents of a source break each rule then says
how far its other documents can be trusted. That rate is shrunk towards the usual one by a beta prior
fitted to all sources, so that a source with few documents is not condemned by some bad luck. A source
loses all of its documents if its rate is surely high, and surely far above that of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.expressions import let
from utxoscope.llm.storage import stored

_SPACES = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur twice or more in the array.

    The runs are sorted by hash, so equal ones are neighbours; each repeated run then adds the
    words that the next one does not cover.
    """
    last = F.size(words) - 3
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))).otherwise(F.array())

    def repeated(ordered: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(ordered, i)["run"] == run, F.lit(False))
        marked = F.transform(ordered, lambda x, i: F.when(same(x["run"], i - 1) | same(x["run"], i + 1), x["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    covered = let(let(F.sort_array(runs), repeated), lambda places: F.transform(
        places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))))
    return F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)


def text_measures(text: Column) -> Column:
    """A struct of counts over one whole text; all are 0 for a null or empty one.

    ``n_words`` (runs of characters between white space), ``word_chars`` (their code points),
    ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those that equal an earlier
    one) and ``n_repeat_words`` (words inside three-word runs that occur at least twice).
    """
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    per_words = let(F.array_remove(F.split(content, _SPACES), ""), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), _repeated_words(words).alias("n_repeat_words")))
    counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    return F.struct(
        per_words["n_words"].alias("n_words"),
        F.length(F.regexp_replace(content, _SPACES, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        counts["again"].cast("bigint").alias("n_dup_lines"),
        per_words["n_repeat_words"].alias("n_repeat_words"),
        counts["all"].cast("bigint").alias("n_lines"),
    )


def _rules(min_words: int, repeat_percent: int) -> dict[str, Column]:
    """What counts against a source; the first two also fail the document."""
    return {
        "short": F.col("n_words") < min_words,
        "repeated words": 100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


def source_verdicts(measured: DataFrame, rules: dict[str, Column], least_rate: float, deviations: float) -> DataFrame:
    """``judged, condemned``: each source with the names of the rules that its documents break too often.

    The prior has the mean and the spread of all sources' rates. With it, a source's rate is known up to a standard
    deviation. The source is condemned if, ``deviations`` of these below its rate, it would still have
    at least ``least_rate`` and twice the mean rate of the other sources.
    """
    bad = {name: F.sum(rule.cast("bigint")).alias(name) for name, rule in rules.items()}
    sources = measured.groupBy("source").agg(F.count("*").alias("n"), *bad.values())
    sums = [F.sum(x).alias(f"{name} {k}") for name in rules for k, x in enumerate((F.col(name), F.col(name) * F.col(name) / F.col("n")))]
    total = sources.agg(F.count("*").alias("sources"), F.sum("n").alias("n"), *sums).first()
    n = total["n"] or 0
    others = n - F.col("n")

    def broken(name: str) -> Column:
        mean = total[f"{name} 0"] / n
        within = mean * (1 - mean)
        between = total[f"{name} 1"] / n - mean**2 - within * total["sources"] / n
        # The prior counts as so many documents; with equal rates everywhere, as many as there are.
        weight = max(within / between - 1, 0.0) if between > 0 else float(n)
        rate = (F.col(name) + weight * mean) / (F.col("n") + weight)
        surely = rate - deviations * F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1))
        return (surely >= least_rate) & (surely >= 2 * (total[f"{name} 0"] - F.col(name)) / others)

    names = F.array(*[F.when((others > 0) & broken(name), F.lit(name)) for name in rules]) if n else F.array().cast("array<string>")
    return sources.select(F.col("source").alias("judged"), F.array_compact(names).alias("condemned"))


def judge_quality(docs: DataFrame, min_words: int = 50, repeat_percent: int = 50, least_rate: float = 0.2, deviations: float = 3.0) -> DataFrame:
    """Measure and judge every document: one row per row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, the counts of :func:`text_measures`, ``base_failed``, ``kept``, ``source`` and ``condemned``.
    A text fails with fewer than ``min_words`` words or more than ``repeat_percent`` of them in repeated
    runs. It is kept if it did not fail and no rule condemns its source (:func:`source_verdicts`).
    Null texts have no words and fail; a null source is a source like others; repeated rows count as often
    as given. An only source is never condemned. Other columns are ignored; an empty table gives an empty result.
    """
    rules = _rules(min_words, repeat_percent)
    measured = docs.select("doc_id", "source", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*", "source")
    measured = stored(measured.withColumn("base_failed", rules["short"] | rules["repeated words"]))
    verdicts = source_verdicts(measured, rules, least_rate, deviations)
    return (
        measured.join(verdicts, F.col("source").eqNullSafe(F.col("judged")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.size("condemned") == 0)).alias("kept"), "source", "condemned", "n_lines")
    )
