"""Which sums people mix, compared with ordinary payments: quantiles of output values.

Exact quantiles of a year need all outputs of that year. Instead, each period keeps a small summary (a
KLL sketch) for CoinJoins and one for all other transactions. Summaries of neighbouring periods
merge into one that is as good as if it had seen all their outputs, so quarters and years come from
the stored summaries, without the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import transaction_features
from utxoscope.sources.ledger import Ledger

#: Size of a summary. Ranks are then off by about 0.2 percent of the outputs, for any number of these.
SKETCH_SIZE = 1600
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def value_summaries(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """``start_block, is_coinjoin, summary`` for every period of ``grid``, over the distinct outputs above 0 of its transactions."""
    flagged = transaction_features(ledger, grid).select("start_block", "txid", det.coinjoin().alias("is_coinjoin"))
    outputs = ledger.tx_out.filter(F.col("value") > 0).select("txid", "output_index", "value").distinct()
    return (flagged.join(outputs, "txid").groupBy(F.col("start_block").cast("bigint").alias("start_block"), "is_coinjoin")
            .agg(F.kll_sketch_agg_bigint("value", F.lit(SKETCH_SIZE)).alias("summary")))


def value_quantiles(summaries: DataFrame, first_height: int, lengths: list[int]) -> DataFrame:
    """Quantiles for periods of each length, a multiple of that of the summaries, from ``first_height`` on."""
    periods = F.array(*[F.struct(
        F.lit(n).cast("bigint").alias("period_length"),
        (F.col("start_block") - F.pmod(F.col("start_block") - first_height, F.lit(n))).cast("bigint").alias("start_block")) for n in lengths])
    merged = (summaries.select("is_coinjoin", "summary", F.inline(periods)).groupBy("period_length", "start_block", "is_coinjoin")
              .agg(F.kll_merge_agg_bigint("summary", F.lit(SKETCH_SIZE)).alias("summary")))
    return merged.select("period_length", "start_block", "is_coinjoin", F.kll_sketch_get_n_bigint("summary").alias("outputs"),
                         *[F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).alias(name) for name, q in SHARES.items()])
