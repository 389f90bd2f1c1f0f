"""Phases of adoption, significance of events and value quantiles, against trying everything in Python."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

from utxoscope.operators import events
from utxoscope.plans import jobs, reports
from utxoscope.sources.ledger import read_ledger

DATED = "detector string, start_block bigint, end_block bigint, heuristic_count bigint, total_transactions bigint, period_start timestamp"
EVENTS = "event_id bigint, label string, event_time timestamp"
START = datetime(2020, 1, 1)


def series(name: str, counts: list[int], totals: list[int]) -> list[tuple]:
    return [(name, 1008 * k, 1008 * k + 1007, x, n, START + timedelta(days=7 * k)) for k, (x, n) in enumerate(zip(counts, totals, strict=True))]


def best_cut(rows: list[tuple]) -> tuple[int, int] | None:
    def error(part: list[tuple]) -> Fraction:
        ratio = Fraction(sum(r[3] for r in part), sum(r[4] for r in part))
        return sum(r[4] * (Fraction(r[3], r[4]) - ratio) ** 2 for r in part)

    n = len(rows)
    cuts = [(error(rows[:i]) + error(rows[i:j]) + error(rows[j:]), i, j) for i in range(4, n - 7) for j in range(i + 4, n - 3)]
    lowest = min(cuts)[0] if cuts else 0
    return min((i, j) for e, i, j in cuts if e <= lowest + Fraction(1, 10**9)) if cuts else None


def test_phases_match_all_cuts(spark):
    rng = random.Random(5)
    rows = series("rise", [1] * 6 + [30] * 7 + [3] * 5, [100] * 18) + series("flat", [5] * 15, [50] * 15) + series("short", [1] * 11, [9] * 11)
    rows += series("twelve", [0] * 12, [1] * 12)
    for k in range(6):
        totals = [rng.randrange(1, 60) for _ in range(rng.randrange(12, 26))]
        rows += series(f"random{k}", [rng.randrange(n + 1) for n in totals], totals)
    dated = [(3, "b", START + timedelta(days=40)), (2, "a", START + timedelta(days=44)), (1, "c", None), (9, "d", START + timedelta(days=90))]
    found = defaultdict(list)
    for r in events.adoption_phases(spark.createDataFrame(rows, DATED), spark.createDataFrame(dated, EVENTS)).collect():
        found[r.detector].append(r)
    by_name = defaultdict(list)
    for r in rows:
        by_name[r[0]].append(r)
    assert "short" not in found and len(found) == 9
    for name, phases in found.items():
        phases.sort(key=lambda r: r.phase)
        own, (i, j) = by_name[name], best_cut(by_name[name])
        assert [(r.phase, r.start_block, r.end_block) for r in phases] == [(1, 0, own[i][1] - 1), (2, own[i][1], own[j][1] - 1), (3, own[j][1], own[-1][2])]
        for r, part in zip(phases, (own[:i], own[i:j], own[j:]), strict=True):
            assert abs(r.ratio - sum(x[3] for x in part) / sum(x[4] for x in part)) < 1e-12
            near = min((abs(t - part[0][5]), e) for e, _, t in dated if t)[1]
            assert r.event_id == (None if r.phase == 1 else near)
    assert [(r.start_block // 1008) for r in found["rise"]] == [0, 6, 13]
    # Days 40 and 44 are equally far from day 42.
    assert found["rise"][1].event_id == 2
    undated = events.adoption_phases(spark.createDataFrame(rows, DATED), spark.createDataFrame(dated[2:3], EVENTS))
    assert {r.event_id for r in undated.collect()} == {None}


def plain_significance(own: list[tuple], at: list[tuple[int, int]]) -> dict[int, tuple]:
    changes = {}
    for k, row in enumerate(own):
        before, after = own[max(0, k - 4) : k], own[k : k + 4]
        ratio = lambda part: sum(r[3] for r in part) / sum(r[4] for r in part)
        changes[row[1]] = ratio(after) - ratio(before) if before else None
    sizes = [abs(c) for c in changes.values() if c is not None]
    place = {start: k for k, start in enumerate(s for s, c in changes.items() if c is not None)}
    hits = [place[start] for _, start in at if start in place]
    means = [sum(sizes[(p + move) % len(sizes)] for p in hits) / len(hits) for move in range(len(sizes))] if hits else []
    joint = sum(m > means[0] - 1e-12 for m in means) / len(means) if hits else None
    return {e: (changes[start], None if changes[start] is None else sum(s > abs(changes[start]) - 1e-12 for s in sizes) / len(sizes), joint) for e, start in at}


def test_a_planted_jump_is_significant_and_noise_is_not(spark):
    rng = random.Random(9)
    rows = series("jump", [2 + rng.randrange(3) for _ in range(30)] + [40 + rng.randrange(3) for _ in range(30)], [100] * 60)
    rows += series("noise", [10 + rng.randrange(9) for _ in range(60)], [100] * 60)
    at = [(1, 30 * 1008), (2, 30 * 1008), (3, 0), (4, 50 * 1008), (5, 7)]
    annotated = spark.createDataFrame(at, "event_id bigint, start_block bigint")
    study = spark.createDataFrame(rows, DATED)
    found = {(r.event_id, r.detector): (r.change, r.p_value, r.joint_p_value) for r in events.event_significance(annotated, study).collect()}
    for name in ("jump", "noise"):
        want = plain_significance([r for r in rows if r[0] == name], at[:4])
        assert {e for e, d in found if d == name} == {1, 2, 3, 4}
        for e, values in want.items():
            assert all(a is b is None or abs(a - b) < 1e-12 for a, b in zip(found[e, name], values, strict=True))
    assert found[1, "jump"][1] < 0.02 and found[1, "jump"][2] < 0.1 and found[1, "noise"][2] > 0.1
    only_first = events.event_significance(annotated.filter("event_id = 3"), study).collect()
    assert [(r.change, r.p_value, r.joint_p_value) for r in only_first] == [(None, None, None)] * 2


def test_reports_over_a_ledger(spark, sf0001, sf001):
    impact = {(r.event_id, r.detector, r.change) for r in jobs.event_impact(spark, sf0001).collect()}
    tested = jobs.event_significance(spark, sf0001).collect()
    assert {(r.event_id, r.detector, r.change) for r in tested} == impact
    assert all(0 < p <= 1 for r in tested for p in (r.p_value, r.joint_p_value) if p is not None)
    assert jobs.adoption_phases(spark, sf001).count() == 12


def test_value_quantiles_are_within_their_error(spark, sf001, tmp_path):
    spark.conf.set("spark.utxoscope.reports.dir", str(tmp_path))
    try:
        found = reports.output_value_quantiles(spark, sf001).collect()
    finally:
        spark.conf.unset("spark.utxoscope.reports.dir")
    flags = jobs.tx_detector_flags(spark, sf001).select("start_block", "txid", "is_coinjoin")
    ledger = read_ledger(spark, sf001)
    lowest = ledger.blocks.agg({"height": "min"}).first()[0]
    outputs = flags.join(ledger.tx_out.filter("value > 0").select("txid", "output_index", "value").distinct(), "txid").collect()
    values = defaultdict(list)
    for length in (1008, 4032, 52416):
        for r in outputs:
            values[length, r.start_block - (r.start_block - lowest) % length, r.is_coinjoin].append(r.value)
    assert {(r.period_length, r.start_block, r.is_coinjoin): r.outputs for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = sorted(values[r.period_length, r.start_block, r.is_coinjoin])
        for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert bisect_left(own, value) <= (q + 0.01) * len(own) and bisect_right(own, value) >= (q - 0.01) * len(own)
            assert own[bisect_left(own, value)] == value
        assert r.p10 <= r.p50 <= r.p90 <= r.p99
