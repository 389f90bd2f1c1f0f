"""Each detector on hand-built transactions on both sides of every threshold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledger_builder import LedgerBuilder, hex64
from utxoscope.functions import scripts
from utxoscope.operators import detectors as det
from utxoscope.operators.placement import grid_for
from utxoscope.operators.study import adoption_study, detector_series, flagged_transactions

# case: (inputs, output values, expected matches among coinswap/coinjoin/coinshuffle)
CASES = {
    "one_input": (1, [50000, 50000], set()),
    "equal_five": (5, [9000] * 5, {"coinswap", "coinjoin", "coinshuffle"}),
    "join_bounds": (2, [1000, 2000, 3000, 4000], {"coinjoin"}),
    "join_true_division": (2, [1000, 2000, 3000, 4000, 5000], set()),
    "swap_weighted_match": (2, [100000, 126000], {"coinswap"}),
    "swap_weighted_miss": (2, [100000, 132000], set()),
    "swap_range_inclusive": (2, [10000000, 10200000], {"coinswap"}),
    "swap_range_over": (2, [10000000, 10200001], set()),
    "shuffle_just_below": (3, [1000000, 1000000, 1000190], {"coinswap", "coinshuffle"}),
    "shuffle_just_above": (3, [1000000, 1000000, 1000205], {"coinswap"}),
    "zero_values": (3, [0, 0, 0], set()),
    "single_value": (1, [9000], set()),
}


@pytest.fixture(scope="module")
def built(spark):
    b = LedgerBuilder()
    h0 = b.block(430000)
    h1 = b.block(430001)
    for label, (n, values, _) in CASES.items():
        b.standard(label, [h0], n, values)
    # Placed twice in the period: the deviation is weighted by placements too.
    b.standard("shuffle_two_placements", [h0, h1], 3, [1000000, 1000000, 1000205])
    # All inputs spend outputs of one funder.
    f = b.funder("shared", [1, 2, 3])
    b.transaction("shared_funder", [h0], [(f, 0), (f, 1), (f, 2)], [9000] * 3)
    # Two outputs share an address: three distinct addresses for three funders.
    b.standard("shared_address", [h0], 3, [9000] * 4, addresses=["x", "y", "z", "z"])
    # A NULL address does not count but its value enters the deviation.
    b.standard("null_address_zero", [h0], 3, [9000, 9000, 9000, 0], addresses=["p", "q", "r", None])
    # One input resolves to nothing.
    spends = [(b.funder("unres-0", [100000]), 0), (b.funder("unres-1", [100000]), 0), (hex64("missing"), 7)]
    b.transaction("one_unresolved", [h0], spends, [9000] * 3)
    # Coinbase: unresolved, still counted in the total.
    b.transaction("coinbase", [h0], [b.coinbase_spend()], [9000] * 4)
    # Data carrier written as text, and as hex.
    b.standard("op_return_text", [h0], 2, [9000] * 3, addresses=["a", "b", None],
               scripts=[scripts_plain(), scripts_plain(), "OP_RETURN 00"])
    b.standard("op_return_hex", [h0], 2, [9000] * 3, addresses=["a", "b", None],
               scripts=[scripts_plain(), scripts_plain(), "6a0100"])
    return b.ledger(spark)


def scripts_plain() -> str:
    return "76a914" + "cd" * 20 + "88ac"


EXTRA = {
    "shuffle_two_placements": {"coinswap", "coinshuffle"},
    "shared_funder": {"coinswap"},
    "shared_address": {"coinswap", "coinshuffle"},
    "null_address_zero": set(),
    "one_unresolved": {"coinswap"},
    "coinbase": set(),
    "op_return_text": set(),
    "op_return_hex": {"coinswap"},
}


def test_case_flags(built):
    grid = grid_for(built)
    flags = flagged_transactions(built, grid, {**det.study_flags(), "swap_hex": det.coinswap(op_return="hex")})
    rows = {r["txid"]: r for r in flags.collect()}
    expected = {label: want for label, (_, _, want) in CASES.items()} | EXTRA
    for label, want in expected.items():
        row = rows[hex64(f"tx:{label}")]
        got = {name for name in ("coinswap", "coinjoin", "coinshuffle") if row[f"is_{name}"]}
        assert got == want, (label, got, want)
        assert row["is_stealth"] is False
    assert rows[hex64("tx:op_return_hex")]["swap_hex"] is False
    assert rows[hex64("tx:op_return_text")]["swap_hex"] is True


def test_repeated_placement_counts_once(built):
    series = detector_series(built, "coinshuffle").collect()
    assert len(series) == 1
    row = series[0]
    assert row["total_transactions"] == len(CASES) + len(EXTRA)
    assert row["heuristic_count"] == sum("coinshuffle" in w for _, _, w in CASES.values()) + sum(
        "coinshuffle" in w for w in EXTRA.values())


def test_study_equals_separate_detectors(built):
    study = {(r["detector"], r["start_block"]): r["heuristic_count"] for r in adoption_study(built).collect()}
    for name in det.STUDY_DETECTORS:
        for r in detector_series(built, name).collect():
            assert study[(det.SERIES_NAMES[name], r["start_block"])] == r["heuristic_count"]


def test_unknown_detector_raises():
    with pytest.raises(ValueError):
        det.detector("no_such_detector")


SCRIPT_CASES = [
    ("6a26" + "0" * 66, True, True),
    ("6a26" + "0" * 76, False, True),
    ("6A26" + "0" * 66, False, False),
    ("2102" + "0" * 64, True, False),
    ("2103" + "0" * 64, True, False),
    ("2104" + "0" * 64, False, False),
    ("2102" + "0" * 64 + "ac", False, False),
    (None, False, False),
]


def test_stealth_script_shapes(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SCRIPT_CASES], "s string")
    got = df.select(F.coalesce(scripts.stealth_script(F.col("s")), F.lit(False)).alias("a"),
                    F.coalesce(scripts.stealth_documented(F.col("s")), F.lit(False)).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(a, b) for _, a, b in SCRIPT_CASES]


def test_op_return_like_underscore(spark):
    df = spark.createDataFrame([("OP_RETURN 00",), ("OPxRETURN",), ("op_return",), ("6a0100",)], "s string")
    got = [r[0] for r in df.select(scripts.op_return_text(F.col("s"))).collect()]
    assert got == [True, True, False, False]
