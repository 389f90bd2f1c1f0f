"""The adoption study: detector flags, per-period series and their long union.

Everything derives from one feature frame, so the full study (period totals
and every detector) is a single plan with a single scan of each table, in
place of one query per period per detector.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import DEFAULT_PERIOD_LENGTH, PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import transaction_features
from utxoscope.operators.placement import grid_for
from utxoscope.operators.series import long_series, normalize, period_counts
from utxoscope.sources.ledger import Ledger

DOCUMENTED = ("coinjoin_documented", "coinshuffle_documented")


def _needs_input_rows(names: Iterable[str]) -> bool:
    return any(n in DOCUMENTED for n in names)


def flagged_transactions(ledger: Ledger, grid: PeriodGrid, flags: dict[str, Column],
                         include_input_rows: bool = False) -> DataFrame:
    """Feature frame with the given flag columns added."""
    feats = transaction_features(ledger, grid, include_input_rows=include_input_rows)
    return feats.withColumns(flags)


def tx_detector_flags(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH,
                      grid: PeriodGrid | None = None) -> DataFrame:
    """One row per placed (start_block, txid) with a never-NULL flag per study detector."""
    grid = grid or grid_for(ledger, period_length)
    flags = det.study_flags()
    return flagged_transactions(ledger, grid, flags).select("start_block", "txid", *flags)


def detector_series(ledger: Ledger, name: str, period_length: int = DEFAULT_PERIOD_LENGTH,
                    grid: PeriodGrid | None = None, **thresholds) -> DataFrame:
    """The normalised series of one named detector."""
    flag = det.detector(name, **thresholds)
    grid = grid or grid_for(ledger, period_length)
    feats = transaction_features(ledger, grid, include_input_rows=_needs_input_rows([name]))
    return normalize(period_counts(feats, {"heuristic_count": flag}), grid)


def study_counts(ledger: Ledger, grid: PeriodGrid,
                 detectors: Iterable[str] = det.STUDY_DETECTORS) -> DataFrame:
    """Per period: total_transactions and one count column per detector (named as the detector)."""
    names = list(detectors)
    for name in names:
        det.detector(name)  # raises on an unknown name before any work starts
    feats = transaction_features(ledger, grid, include_input_rows=_needs_input_rows(names))
    return period_counts(feats, {name: det.detector(name) for name in names})


def adoption_study(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH,
                   detectors: Iterable[str] = det.STUDY_DETECTORS,
                   grid: PeriodGrid | None = None) -> DataFrame:
    """All study series in one long frame keyed by (detector, start_block)."""
    names = list(detectors)
    grid = grid or grid_for(ledger, period_length)
    counts = study_counts(ledger, grid, names)
    labels = {name: det.SERIES_NAMES.get(name, name) for name in names}
    return long_series(counts, grid, labels)


def detector_overlap(flags: DataFrame) -> DataFrame:
    """Per period, transactions per combination of study flags (``none`` for no flag)."""
    parts = [F.when(F.col(f"is_{name}"), F.lit(name)) for name in det.STUDY_DETECTORS]
    combo = F.concat_ws("+", *parts)
    combo = F.when(combo == "", F.lit("none")).otherwise(combo)
    return (flags.groupBy("start_block", combo.alias("combo"))
            .agg(F.count(F.lit(1)).alias("tx_count")))


def detector_matches(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """Every matching (detector, start_block, txid), with the txid's output shape for review."""
    grid = grid_for(ledger, period_length)
    flags = det.study_flags()
    feats = flagged_transactions(ledger, grid, flags)
    pairs = F.array(*[F.struct(F.lit(det.SERIES_NAMES[n]).alias("detector"), F.col(f"is_{n}").alias("hit"))
                      for n in det.STUDY_DETECTORS])
    return (feats.select("start_block", "txid", "output_count", "output_addresses",
                         F.explode(pairs).alias("_d"))
            .filter(F.col("_d.hit"))
            .select(F.col("_d.detector").alias("detector"), "start_block", "txid",
                    "output_count", "output_addresses"))


def embedding_false_positives(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """Per detector and period: matches, and how many of them also embed data (a 6a output)."""
    grid = grid_for(ledger, period_length)
    feats = transaction_features(ledger, grid)
    counts = {}
    for name in det.STUDY_DETECTORS:
        flag = det.detector(name)
        counts[f"{name}__m"] = flag
        counts[f"{name}__d"] = flag & F.col("has_op_return_hex")
    per_period = period_counts(feats, counts)
    rows = F.array(*[F.struct(F.lit(det.SERIES_NAMES[n]).alias("detector"),
                              F.col(f"{n}__m").alias("matches"), F.col(f"{n}__d").alias("with_data"))
                     for n in det.STUDY_DETECTORS])
    return (per_period.select("start_block", F.explode(rows).alias("_r"))
            .select(F.col("_r.detector").alias("detector"), "start_block",
                    F.col("_r.matches").cast("bigint").alias("matches"),
                    F.col("_r.with_data").cast("bigint").alias("with_data"),
                    (F.col("_r.matches") - F.col("_r.with_data")).cast("bigint").alias("without_data")))


# Implemented detector versus its written counterpart, named "a/b".
AGREEMENT_PAIRS = (
    ("coinjoin", "coinjoin_documented", "coinjoin_series/coinjoin_documented"),
    ("coinshuffle", "coinshuffle_documented", "coinshuffle_series/coinshuffle_documented"),
    ("stealth", "stealth_documented", "stealth_series/stealth_documented"),
    ("coinswap", "coinswap_hex", "coinswap_series/coinswap_hex_series"),
)


def detector_agreement(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """Per pair and period: transactions matching both versions, only the first, only the second."""
    grid = grid_for(ledger, period_length)
    feats = transaction_features(ledger, grid, include_input_rows=True)
    counts = {}
    for i, (a, b, _) in enumerate(AGREEMENT_PAIRS):
        fa, fb = det.detector(a), det.detector(b)
        counts[f"p{i}_both"] = fa & fb
        counts[f"p{i}_a"] = fa & ~fb
        counts[f"p{i}_b"] = ~fa & fb
    per_period = period_counts(feats, counts)
    rows = F.array(*[F.struct(F.lit(label).alias("pair"), F.col(f"p{i}_both").alias("both"),
                              F.col(f"p{i}_a").alias("only_a"), F.col(f"p{i}_b").alias("only_b"))
                     for i, (_, _, label) in enumerate(AGREEMENT_PAIRS)])
    return (per_period.select("start_block", F.explode(rows).alias("_r"))
            .select(F.col("_r.pair").alias("pair"), "start_block",
                    F.col("_r.both").cast("bigint").alias("both"),
                    F.col("_r.only_a").cast("bigint").alias("only_a"),
                    F.col("_r.only_b").cast("bigint").alias("only_b")))


def variation_form_comparison(ledger: Ledger, period_length: int = DEFAULT_PERIOD_LENGTH) -> DataFrame:
    """Per detector and period: CoinSwap/CoinShuffle counts under three deviation forms."""
    grid = grid_for(ledger, period_length)
    feats = transaction_features(ledger, grid)
    counts = {}
    for form in ("inputs", "sample", "population"):
        counts[f"coinswap__{form}"] = det.coinswap(weighting=form)
        counts[f"coinshuffle__{form}"] = det.coinshuffle(weighting=form)
    per_period = period_counts(feats, counts)
    rows = F.array(*[F.struct(F.lit(det.SERIES_NAMES[n]).alias("detector"),
                              F.col(f"{n}__inputs").alias("weighted"),
                              F.col(f"{n}__sample").alias("sample"),
                              F.col(f"{n}__population").alias("population"))
                     for n in ("coinswap", "coinshuffle")])
    return (per_period.select("start_block", F.explode(rows).alias("_r"))
            .select(F.col("_r.detector").alias("detector"), "start_block",
                    *[F.col(f"_r.{c}").cast("bigint").alias(c) for c in ("weighted", "sample", "population")]))
