"""Ready-made jobs over a folder of Parquet tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.llm.exact_dedup import exact_duplicates
from utxoscope.llm.extraction import extract_pages
from utxoscope.llm.line_dedup import remove_repeated_lines
from utxoscope.llm.mixing import mix_sources
from utxoscope.llm.near_dedup import near_duplicates
from utxoscope.llm.packing import pack_documents
from utxoscope.llm.periodic_runs import collapse_runs
from utxoscope.llm.quality import judge_quality
from utxoscope.llm.simhash_dedup import simhash_duplicates
from utxoscope.llm.source_divergence import source_divergence
from utxoscope.llm.toxicity import fit_toxicity
from utxoscope.llm.url_rules import judge_urls

#: Host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Weights 3, 1, 2, repeating, in the order of the sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, sf_dir, "pages"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which web pages the URL rules allow and block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, sf_dir, "pages"), rules)


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_lines(table(spark, sf_dir, "documents"))


def packed_documents_of(docs: DataFrame) -> DataFrame:
    """Where every piece of the documents lies in sequences of 2048 tokens, with a checksum of its token ids."""
    packed = pack_documents(docs, tokenizer_path(), keep_ids=lambda ids: zlib.crc32(ids).to_bytes(4, "big"))
    checksum = F.conv(F.hex("ids"), 16, 10).cast("bigint")
    return packed.select("doc_id", "start", "length", checksum.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`packed_documents_of` for all documents."""
    return packed_documents_of(table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes."""
    return mix_sources(table(spark, sf_dir, "documents"), source_weights)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdicts for every document."""
    return judge_quality(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning, to measure accuracy on."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_duplicates(table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are alike to 80 percent."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=2)


def source_word_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How differently the sources of each language use its common words."""
    return source_divergence(table(spark, sf_dir, "documents"))


def fingerprint_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return simhash_duplicates(table(spark, sf_dir, "documents"))


def _text_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs every document has, the one with most repetitions, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, keep_text=_text_digest)
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.col("text").alias("collapsed_sha256"),
    )
