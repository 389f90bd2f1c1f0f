"""Putting the series on a time axis and relating them to outside events.

Periods are height ranges; their clock span is the earliest and latest block
time of the blocks inside (stale blocks included, block times are noisy). The
per-period tables here have one row per period, a size fixed by the chain
height and the period length rather than by the transaction volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid

EVENT_WINDOW = 4
#: Changes and means of changes this close to each other count as equal.
EQUAL_WITHIN = 1e-12
#: Cuts whose squared errors are this close to each other are equally good.
TIED_WITHIN = 1e-9


def period_times(blocks: DataFrame, grid: PeriodGrid) -> DataFrame:
    """Per grid period: earliest and latest block time as UTC timestamps."""
    return (blocks.select(grid.start(F.col("height")).alias("start_block"), "block_time")
            .groupBy("start_block")
            .agg(F.timestamp_seconds(F.min("block_time")).alias("period_start"),
                 F.timestamp_seconds(F.max("block_time")).alias("period_end")))


def dated_series(study: DataFrame, blocks: DataFrame, grid: PeriodGrid) -> DataFrame:
    """Every study row plus the clock span of its period."""
    return study.join(period_times(blocks, grid), "start_block", "left").select(
        *study.columns, "period_start", "period_end")


def annotate_events(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach each dated event to the period with the latest start at or before it (as-of join).

    ``periods`` holds start_block, period_start and period_end. Events without a
    time, before the first period start or after the last period end are
    dropped; an event in a gap goes to the period before it. Each period reaches up
    to the start of the next and is looked up by the days it covers, so the events need
    no sorting. The days of the chain, a few thousand rows, go to every task.
    """
    in_time = Window.orderBy("period_start", "start_block")
    spans = periods.select(
        F.col("start_block").cast("bigint").alias("start_block"), F.col("period_start").alias("_from"),
        F.lead("period_start").over(in_time).alias("_next"), F.max("period_end").over(Window.partitionBy()).alias("_end"))
    days = spans.withColumn("_day", F.explode(F.sequence(F.to_date("_from"), F.to_date(F.coalesce("_next", "_end")))))
    time = F.col("event_time")
    return (events.filter(time.isNotNull()).withColumn("_day", F.to_date(time)).join(F.broadcast(days), "_day")
            .filter((time >= F.col("_from")) & (time <= F.col("_end")) & (F.col("_next").isNull() | (time < F.col("_next"))))
            .select("event_id", "label", "event_time", "start_block"))


def period_changes(study: DataFrame, width: int = EVENT_WINDOW) -> DataFrame:
    """For every period of a detector, the pooled match ratio in the ``width`` periods before it and from it on."""
    ordered = Window.partitionBy("detector").orderBy("start_block")
    before = ordered.rowsBetween(-width, -1)
    after = ordered.rowsBetween(0, width - 1)
    pooled = study.select(
        "detector", "start_block",
        F.sum("heuristic_count").over(before).alias("_cb"), F.sum("total_transactions").over(before).alias("_tb"),
        F.sum("heuristic_count").over(after).alias("_ca"), F.sum("total_transactions").over(after).alias("_ta"))
    rb = F.when(F.col("_tb") > 0, F.col("_cb").cast("double") / F.col("_tb").cast("double"))
    ra = F.when(F.col("_ta") > 0, F.col("_ca").cast("double") / F.col("_ta").cast("double"))
    return (pooled.select("detector", "start_block", rb.alias("ratio_before"), ra.alias("ratio_after"))
            .withColumn("change", F.col("ratio_after") - F.col("ratio_before")))


def event_impact(annotated: DataFrame, study: DataFrame, width: int = EVENT_WINDOW) -> DataFrame:
    """Pooled match ratio in the ``width`` periods before each event and from its period on."""
    return (annotated.select("event_id", "start_block").join(period_changes(study, width), "start_block")
            .select("event_id", "detector", "ratio_before", "ratio_after", "change"))


def event_significance(annotated: DataFrame, study: DataFrame, width: int = EVENT_WINDOW) -> DataFrame:
    """How often chance alone would give a change like that at an event: one row for each event and detector.

    ``p_value`` is the share of all periods whose change is at least as far from 0. ``joint_p_value`` judges all
    events of a detector together. It moves them along the series by every possible distance, from its end on
    to its start, and is the share of these moves that give a mean change at least as large. Moving
    them together keeps their distances, and the series its own ups and downs. Both are null without a change.
    """
    changes = period_changes(study, width)
    by_start = Window.partitionBy("detector").orderBy("start_block")
    placed = changes.filter(F.col("change").isNotNull()).select(
        "detector", "start_block", F.abs("change").alias("size"), (F.row_number().over(by_start) - 1).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("detector")).alias("periods"))
    hits = (annotated.groupBy("start_block").agg(F.count(F.lit(1)).alias("events"))
            .join(placed, "start_block").select("detector", "periods", "place", "events"))
    # Events of a period count together, so there are no more rows than pairs of periods.
    moved = (hits.select("detector", "periods", "events", "place", F.explode(F.sequence(F.lit(0), F.col("periods").cast("int") - 1)).alias("move"))
             .select("detector", "move", "events", ((F.col("place") + F.col("move")) % F.col("periods")).alias("place"))
             .join(placed.select("detector", "place", "size"), ["detector", "place"])
             .groupBy("detector", "move").agg((F.sum(F.col("events") * F.col("size")) / F.sum("events")).alias("mean")))
    unmoved = moved.filter(F.col("move") == 0).select("detector", F.col("mean").alias("_mean"))
    joint = (moved.join(unmoved, "detector").groupBy("detector")
             .agg(F.avg((F.col("mean") - F.col("_mean") > -EQUAL_WITHIN).cast("int")).alias("joint_p_value")))
    sizes = placed.groupBy("detector").agg(F.collect_list("size").alias("_sizes"))
    alike = F.filter("_sizes", lambda size: size - F.abs("change") > -EQUAL_WITHIN)
    p_value = F.when(F.col("change").isNotNull(), F.size(alike) / F.size("_sizes"))
    impact = annotated.select("event_id", "start_block").join(changes, "start_block")
    return (impact.join(sizes, "detector", "left").join(joint, "detector", "left")
            .select("event_id", "detector", "change", p_value.alias("p_value"), "joint_p_value"))


def adoption_phases(dated: DataFrame, events: DataFrame, shortest: int = 4) -> DataFrame:
    """Cut the history of each detector into the three phases that fit it best: one row for each phase.

    ``dated`` is the long study frame with ``period_start``. A phase has one match ratio for all its periods, at
    least ``shortest`` of them, and the cut with the smallest squared error, weighted by transactions, is taken;
    of equal ones the earliest. Sums up to each period give the error of any phase at once. Phases 2 and 3
    have the dated event nearest to their start. A detector with too few periods has no rows.
    """
    detector = Window.partitionBy("detector")
    so_far = detector.orderBy("start_block")
    count, total = F.col("heuristic_count"), F.col("total_transactions")
    # Counted from the overall ratio, which keeps the sums small and so exact.
    rest = count - total * (F.sum(count).over(detector) / F.sum(total).over(detector))
    sums = dated.select("detector", "start_block", "end_block", "period_start", count, total, rest.alias("_rest")).select(
        "*", F.row_number().over(so_far).alias("n"), F.count(F.lit(1)).over(detector).alias("periods"),
        F.sum("_rest").over(so_far).alias("r"), F.sum(total).over(so_far).alias("t"),
        F.sum("_rest").over(detector).alias("r_all"), F.sum(total).over(detector).alias("t_all"))
    first = sums.filter(F.col("n") >= shortest).select("detector", F.col("n").alias("i"), F.col("r").alias("r_i"), F.col("t").alias("t_i"))
    second = sums.filter(F.col("periods") - F.col("n") >= shortest).select("detector", F.col("n").alias("j"), "r", "t", "r_all", "t_all")
    explained = (F.col("r_i") ** 2 / F.col("t_i") + (F.col("r") - F.col("r_i")) ** 2 / (F.col("t") - F.col("t_i"))
                 + (F.col("r_all") - F.col("r")) ** 2 / (F.col("t_all") - F.col("t")))
    # One row for each pair of periods of a detector.
    cuts = first.join(second, "detector").filter(F.col("j") - F.col("i") >= shortest).select("detector", "i", "j", explained.alias("explained"))
    best = (cuts.withColumn("_most", F.max("explained").over(detector)).filter(F.col("explained") >= F.col("_most") - TIED_WITHIN)
            .groupBy("detector").agg(F.min(F.struct("i", "j")).alias("cut")))

    phase = F.when(F.col("n") <= F.col("cut.i"), 1).when(F.col("n") <= F.col("cut.j"), 2).otherwise(3)
    phases = sums.join(best, "detector").groupBy("detector", phase.alias("phase")).agg(
        F.min("start_block").alias("start_block"), F.max("end_block").alias("end_block"),
        (F.sum(count) / F.sum(total)).alias("ratio"), F.min_by("period_start", "start_block").alias("_from"))
    # Two turns for each detector, compared with every event.
    turns = F.broadcast(phases.filter(F.col("phase") > 1).select("detector", "phase", "_from"))
    away = F.abs(F.unix_micros("event_time") - F.unix_micros("_from"))
    nearest = (events.filter(F.col("event_time").isNotNull()).crossJoin(turns)
               .groupBy("detector", "phase").agg(F.min(F.struct(away.alias("away"), "event_id")).alias("_event")))
    return phases.join(nearest, ["detector", "phase"], "left").select(
        "detector", "phase", "start_block", "end_block", "ratio", F.col("_event.event_id").alias("event_id"))


def adoption_peaks(study: DataFrame, k: int = 3) -> DataFrame:
    """Per detector, the ``k`` periods of highest normalised ratio (earliest first on ties)."""
    ranked = Window.partitionBy("detector").orderBy(F.col("normalized_ratio").desc(), F.col("start_block").asc())
    return (study.withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k)
            .select("detector", F.col("rank").cast("int"), "start_block", "heuristic_count", "normalized_ratio"))
