"""Parameter sweeps: how grid length and thresholds move the detector counts.

Each sweep evaluates every parameter value in one pass over one feature
frame: the values become extra ``count_if`` columns of a single aggregation
(or, for period lengths, an extra key), never a loop of separate jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import attach_features
from utxoscope.operators.placement import tx_periods_multi
from utxoscope.sources.ledger import Ledger

# Sweep grids used by the study's tuning reports.
PERIOD_LENGTHS = (144, 1008, 2016)
VARIATION_THRESHOLDS = (0.00001, 0.0001, 0.001, 0.01, 0.05, 0.15, 0.3)
COINJOIN_MIN_OUTPUTS = tuple(range(2, 11))


def period_length_sweep(ledger: Ledger, grid: PeriodGrid, lengths=PERIOD_LENGTHS) -> DataFrame:
    """Per (period_length, start_block): total transactions and the four study detector counts."""
    periods = tx_periods_multi(ledger, grid, list(lengths))
    feats = attach_features(periods, ledger)
    aggs = [F.count(F.lit(1)).alias("total_transactions")]
    aggs += [F.count_if(det.detector(name)).alias(name) for name in det.STUDY_DETECTORS]
    return (feats.groupBy("period_length", "start_block", "end_block").agg(*aggs)
            .select("period_length", "start_block", "end_block", "total_transactions",
                    *[F.col(n).cast("bigint").alias(n) for n in det.STUDY_DETECTORS]))


def _totals_by_parameter(feats: DataFrame, cases: list[tuple[str | None, object, object]], label: str,
                         value_type: str) -> DataFrame:
    """One aggregation row of counts, unpivoted into ([detector,] label, total_matches) rows.

    ``cases`` lists (detector name or None, parameter value, flag column).
    """
    totals = feats.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(cases)])
    fields = []
    for i, (name, value, _) in enumerate(cases):
        parts = [] if name is None else [F.lit(name).alias("detector")]
        parts += [F.lit(value).cast(value_type).alias(label), F.col(f"c{i}").cast("bigint").alias("total_matches")]
        fields.append(F.struct(*parts))
    out = [] if cases and cases[0][0] is None else ["_r.detector"]
    return totals.select(F.explode(F.array(*fields)).alias("_r")).select(*out, f"_r.{label}", "_r.total_matches")


def variation_threshold_sweep(features: DataFrame, thresholds=VARIATION_THRESHOLDS) -> DataFrame:
    """Total CoinSwap and CoinShuffle matches with the variation bound replaced by each threshold."""
    cases = [(det.SERIES_NAMES[name], float(t), factory(max_variation=t))
             for name, factory in (("coinswap", det.coinswap), ("coinshuffle", det.coinshuffle))
             for t in thresholds]
    return _totals_by_parameter(features, cases, "threshold", "double")


def coinjoin_size_sweep(features: DataFrame, minimums=COINJOIN_MIN_OUTPUTS) -> DataFrame:
    """Total CoinJoin matches as the minimum number of distinct output addresses varies."""
    cases = [(None, int(m), det.coinjoin(min_outputs=m)) for m in minimums]
    return _totals_by_parameter(features, cases, "min_outputs", "int")
