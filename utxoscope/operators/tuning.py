"""Compare successive versions of a detector, as when a rule is tightened over several rounds.

Each round is a named boolean rule over the feature frame. For every round the
report gives its matches over all periods and how they relate to the round
before: carried (matched by both), added (new in this round) and dropped
(matched only by the previous round). When a label column is supplied (for
example from manual inspection), precision and recall of each round against it
are reported as well, over the transactions that have a label. All rounds are evaluated in one aggregation.

``tune_detectors`` searches for better thresholds itself, round by round, against
inspected transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.operators import detectors as det


def stealth_rounds() -> list[tuple[str, Column]]:
    """Successive stealth rules: any data carrier, the written 6a26 prefix, the exact marker shapes."""
    return [
        ("data_carrier", F.col("has_op_return_hex")),
        ("prefix_6a26", F.col("has_stealth_documented")),
        ("marker_shapes", F.col("has_stealth_script")),
    ]


def tuning_rounds(features: DataFrame, rounds, label: Column | None = None) -> DataFrame:
    """One row per round: round, rule, matches, carried, added, dropped[, precision, recall]."""
    aggs = []
    for i, (_, rule) in enumerate(rounds):
        flag = F.coalesce(rule, F.lit(False))
        aggs.append(F.count_if(flag).alias(f"m{i}"))
        if i:
            prev = F.coalesce(rounds[i - 1][1], F.lit(False))
            aggs += [F.count_if(flag & prev).alias(f"c{i}"), F.count_if(flag & ~prev).alias(f"a{i}"),
                     F.count_if(~flag & prev).alias(f"d{i}")]
        if label is not None:
            aggs += [F.count_if(flag & F.coalesce(label, F.lit(False))).alias(f"t{i}"),
                     F.count_if(flag & label.isNotNull()).alias(f"i{i}")]
    if label is not None:
        aggs.append(F.count_if(F.coalesce(label, F.lit(False))).alias("labelled"))
    totals = features.agg(*aggs)
    rows = []
    for i, (name, _) in enumerate(rounds):
        fields = [F.lit(i + 1).alias("round"), F.lit(name).alias("rule"), F.col(f"m{i}").alias("matches"),
                  (F.col(f"c{i}") if i else F.lit(None).cast("bigint")).alias("carried"),
                  (F.col(f"a{i}") if i else F.col(f"m{i}")).alias("added"),
                  (F.col(f"d{i}") if i else F.lit(0).cast("bigint")).alias("dropped")]
        if label is not None:
            fields += [F.try_divide(F.col(f"t{i}").cast("double"), F.col(f"i{i}").cast("double")).alias("precision"),
                       F.try_divide(F.col(f"t{i}").cast("double"), F.col("labelled").cast("double")).alias("recall")]
        rows.append(F.struct(*fields))
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


#: Values tried for each threshold, by detector.
THRESHOLDS: dict[str, dict[str, tuple]] = {
    "coinjoin": {"min_outputs": tuple(range(2, 11))},
    "coinswap": {"max_variation": (0.01, 0.05, 0.1, 0.15, 0.2, 0.3), "max_range": (50_000, 200_000, 1_000_000),
                 "min_addresses": (1, 2, 3)},
    "coinshuffle": {"max_variation": (0.00001, 0.0001, 0.001, 0.01), "min_inputs": (2, 3, 4, 5)},
}


def inspected(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The features of transactions that an inspector could name a ``protocol`` for (``txid, protocol``)."""
    return features.join(labels.where("protocol is not null").select("txid", "protocol"), "txid")


def with_label(features: DataFrame, labels: DataFrame, protocol: str) -> DataFrame:
    """All ``features`` with ``label``: whether an inspector named ``protocol``, null for those not inspected."""
    named = labels.where("protocol is not null").groupBy("txid").agg(F.bool_or(F.col("protocol") == protocol).alias("label"))
    return features.join(named, "txid", "left")


def tune_thresholds(sample: DataFrame, name: str, thresholds: dict[str, tuple]) -> list[tuple]:
    """Move one threshold of a detector after another to its best value on inspected transactions.

    A round tries all values of one threshold, the others held at the best found so far, in one
    aggregation. It ends when a pass over all thresholds brings no higher F1 (the harmonic mean of
    precision and recall); at equal F1 the earlier setting stays. Returns a row for each setting tried:
    detector, round (0 for the defaults), setting, matches, precision, recall, f1, and whether the
    round left it as the best.
    """
    rows: list[tuple] = []
    labelled = F.col("protocol") == name

    def try_all(number: int, settings: list[dict], best: tuple[float, dict]) -> tuple[float, dict]:
        flags = [det.detector(name, **setting) for setting in settings]
        counts = sample.agg(F.count_if(labelled), *[F.struct(F.count_if(f), F.count_if(f & labelled)) for f in flags]).first()
        scores = [2 * right / max(1, matches + counts[0]) for matches, right in counts[1:]]
        for score, setting in zip(scores, settings, strict=True):
            best = (score, setting) if score > best[0] else best
        for score, setting, (matches, right) in zip(scores, settings, counts[1:], strict=True):
            text = ", ".join(f"{k}={v}" for k, v in setting.items()) or "defaults"
            rows.append((name, number, text, matches, right / matches if matches else None,
                         right / counts[0] if counts[0] else None, score, setting == best[1]))
        return best

    best = try_all(0, [{}], (-1.0, {}))
    number, before = 0, -1.0
    while best[0] > before:
        before = best[0]
        for threshold, values in thresholds.items():
            number += 1
            best = try_all(number, [{**best[1], threshold: v} for v in values], best)
    return rows


def tune_detectors(features: DataFrame, labels: DataFrame, thresholds: dict[str, dict[str, tuple]] = THRESHOLDS) -> DataFrame:
    """:func:`tune_thresholds` for several detectors, as one report.

    Only inspected transactions are scored. Where suspicious ones were inspected more often than
    others, precision is higher than it would be over the whole ledger.
    """
    sample = inspected(features, labels).persist()
    try:
        rows = [row for name, values in thresholds.items() for row in tune_thresholds(sample, name, values)]
    finally:
        sample.unpersist()
    return features.sparkSession.createDataFrame(
        rows, "detector string, round int, setting string, matches bigint, precision double, recall double, f1 double, best boolean")
