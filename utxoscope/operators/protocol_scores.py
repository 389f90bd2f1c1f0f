"""Learning from inspected transactions which privacy protocol a transaction uses.

Detectors apply thresholds that somebody has set. Here a random forest learns from the transactions that
an inspector has looked at, and gives each transaction of the ledger a probability for every protocol. It
sees what the detectors see, their own verdicts included, so it starts from them and corrects them.

An inspected transaction is never scored by a forest that has learned from it: transactions are dealt
into folds by their ids, and each fold has a forest of its own that learns from the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import FLAG_COLUMNS, transaction_features
from utxoscope.session import checkpointed
from utxoscope.sources.ledger import Ledger

PROTOCOLS = ("coinjoin", "coinswap", "coinshuffle", "stealth", "none")
FOLDS = 5


def _evidence(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """``txid, fold, features`` of every placed transaction, its periods taken together."""
    flags = det.study_flags()
    features = transaction_features(ledger, grid).withColumns(flags)
    numbers = {name: F.col(name) for name in ("resolved_inputs", "funding_txs", "input_addresses", "output_count", "output_addresses")}
    numbers |= {name: F.col(name).cast("int") for name in (*FLAG_COLUMNS, *flags)}
    numbers |= {
        "mean": F.log1p("value_mean"), "range": F.log1p("value_range"), "spread": F.try_divide("value_stddev_pop", "value_mean"),
        "swap_variation": det.coinswap_variation(), "shuffle_variation": det.coinshuffle_variation(),
        "funders_missing": F.col("output_addresses") - F.col("funding_txs"),
    }
    # A missing value is one that no transaction has.
    known = [F.coalesce(F.max(x).cast("double"), F.lit(-1e9)).alias(name) for name, x in numbers.items()]
    rows = features.groupBy("txid").agg(*known)
    assembled = VectorAssembler(inputCols=list(numbers), outputCol="features").transform(rows)
    return assembled.select("txid", F.pmod(F.xxhash64("txid"), F.lit(FOLDS)).alias("fold"), "features")


def protocol_scores(ledger: Ledger, labels: DataFrame, grid: PeriodGrid) -> DataFrame:
    """One row for each placed transaction: ``txid``, the most probable ``protocol``, and ``p_<protocol>`` for each.

    ``labels`` has ``txid`` and ``protocol``; only those named in ``PROTOCOLS`` teach. With nothing to learn
    from, all protocols are equally probable.
    """
    evidence = checkpointed(_evidence(ledger, grid))
    number = F.array_position(F.array(*[F.lit(p) for p in PROTOCOLS]), F.col("protocol")) - 1
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(PROTOCOLS)}}
    inspected = evidence.join(labels.select("txid", number.cast("double").alias("label")).filter(F.col("label") >= 0), "txid")
    inspected = checkpointed(inspected.select("fold", "features", F.col("label").alias("label", metadata=classes)))

    scored = []
    for fold in range(FOLDS):
        own, others = evidence.filter(F.col("fold") == fold), inspected.filter(F.col("fold") != fold)
        if others.isEmpty():
            scored.append(own.select("txid", F.array(*[F.lit(1 / len(PROTOCOLS))] * len(PROTOCOLS)).alias("p")))
        else:
            forest = RandomForestClassifier(numTrees=60, maxDepth=8, seed=1).fit(others)
            scored.append(forest.transform(own).select("txid", vector_to_array("probability").alias("p")))
    best = F.element_at(F.array(*[F.lit(p) for p in PROTOCOLS]), F.array_position("p", F.array_max("p")).cast("int"))
    return reduce(DataFrame.unionByName, scored).select("txid", best.alias("protocol"), *[F.col("p")[k].alias(f"p_{p}") for k, p in enumerate(PROTOCOLS)])
