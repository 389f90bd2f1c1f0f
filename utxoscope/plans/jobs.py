"""Ready-made jobs: each takes a SparkSession and a ledger folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each opens the
ledger, anchors the period grid and returns a lazy DataFrame; nothing is
collected. Writing results (CSV reports, stored tables) is done by the
functions in ``utxoscope.plans.study`` and ``utxoscope.sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.operators import detectors as det
from utxoscope.operators import placement, series, spends, study
from utxoscope.functions.stats import weighted_variation
from utxoscope.operators.features import transaction_features, tx_features_table
from utxoscope.operators import outputs as output_ops
from utxoscope.session import checkpointed
from utxoscope.sources.ledger import Ledger, read_ledger


def _ledger(spark: SparkSession, ledger_dir: str, events: bool = False) -> Ledger:
    return read_ledger(spark, ledger_dir, with_events=events)


# ---- period statistics and placement -------------------------------------------------

def block_range(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Lowest and highest block height, the anchors of the period grid."""
    return placement.block_range(_ledger(spark, ledger_dir).blocks)


def period_stats(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Distinct placed transactions per 1008-block period, its span and mean per block."""
    return placement.period_stats(_ledger(spark, ledger_dir))


def tx_with_blocks(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every transaction placement with its block height and time."""
    return placement.tx_with_blocks(_ledger(spark, ledger_dir))


def tx_periods(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each placed transaction in its 1008-block period, with its placement count."""
    ledger = _ledger(spark, ledger_dir)
    return placement.tx_periods(ledger, placement.grid_for(ledger))


def distinct_period_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Distinct placed txids and placed rows per period: the series denominator."""
    return placement.distinct_period_transactions(_ledger(spark, ledger_dir))


def height_range_slice(spark: SparkSession, ledger_dir: str, lo: int = 500_000,
                       hi: int = 600_000) -> DataFrame:
    """Transactions placed in an inclusive height range, one row per txid."""
    return placement.height_range_slice(_ledger(spark, ledger_dir), lo, hi)


# ---- spends and per-transaction features ---------------------------------------------

def resolve_inputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each input with the address, value and script of the output it spends."""
    ledger = _ledger(spark, ledger_dir)
    return spends.resolve_inputs(ledger.tx_in, ledger.tx_out)


def input_features(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per spending txid: resolved inputs, distinct funders and distinct spent addresses."""
    ledger = _ledger(spark, ledger_dir)
    return spends.input_features(spends.resolve_inputs(ledger.tx_in, ledger.tx_out, columns=("address",)))


def output_features(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per txid: output rows, distinct addresses, mean, population deviation and range of values."""
    return output_ops.output_features(_ledger(spark, ledger_dir).tx_out).select(
        "txid", "output_count", "output_addresses", "value_mean", "value_stddev_pop", "value_range")


def value_variation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per txid with resolved inputs and outputs: the input-weighted coefficient of variation."""
    ledger = _ledger(spark, ledger_dir)
    ins = spends.input_features(spends.resolve_inputs(ledger.tx_in, ledger.tx_out, columns=("address",)))
    outs = output_ops.output_features(ledger.tx_out)
    joined = ins.join(outs, "txid", "inner").filter(F.col("output_count") > 0)
    return joined.select(
        "txid", F.col("resolved_inputs").alias("k"), F.col("output_count").alias("n"),
        weighted_variation(F.col("value_stddev_pop"), F.col("value_mean"),
                           F.col("resolved_inputs") * F.col("valued_outputs")).alias("variation"))


def outputs_with_height(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every output at the heights of its transaction's placements."""
    ledger = _ledger(spark, ledger_dir)
    placed = placement.tx_with_blocks(ledger).select("txid", "height")
    return (ledger.tx_out.join(placed, "txid", "inner")
            .select("txid", "output_index", "value", "address", "script_pubkey", "height"))


def tx_features(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The per (period, txid) feature table all detectors read."""
    ledger = _ledger(spark, ledger_dir)
    return tx_features_table(transaction_features(ledger, placement.grid_for(ledger)))


def op_return_outputs(spark: SparkSession, ledger_dir: str, mode: str = "text") -> DataFrame:
    """Data-carrier outputs: OP_RETURN text (default) or, in hex mode, scripts starting 6a."""
    return output_ops.op_return_outputs(_ledger(spark, ledger_dir).tx_out, mode)


def stealth_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Outputs whose script has the stealth-marker shape."""
    return output_ops.stealth_outputs(_ledger(spark, ledger_dir).tx_out)


def spend_edges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One-hop spend graph edges with input count and value moved."""
    ledger = _ledger(spark, ledger_dir)
    return spends.spend_edges(spends.resolve_inputs(ledger.tx_in, ledger.tx_out, columns=("value",)))


def coinswap_candidates(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Placed (start_block, txid) pairs without an OP_RETURN-text output."""
    ledger = _ledger(spark, ledger_dir)
    grid = placement.grid_for(ledger)
    periods = placement.tx_periods(ledger, grid).select("start_block", "txid")
    carriers = output_ops.op_return_outputs(ledger.tx_out, "text").select("txid")
    return periods.join(carriers, "txid", "left_anti").select("start_block", "txid")


# ---- detector series -----------------------------------------------------------------

def _series(spark: SparkSession, ledger_dir: str, name: str) -> DataFrame:
    return study.detector_series(_ledger(spark, ledger_dir), name)


def coinswap_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinSwap-shaped transactions per period, normalised by volume."""
    return _series(spark, ledger_dir, "coinswap")


def coinjoin_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinJoin-shaped transactions per period, normalised by volume."""
    return _series(spark, ledger_dir, "coinjoin")


def coinshuffle_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinShuffle-shaped transactions per period, normalised by volume."""
    return _series(spark, ledger_dir, "coinshuffle")


def stealth_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Transactions with a stealth-marker output per period, normalised by volume."""
    return _series(spark, ledger_dir, "stealth")


def coinswap_hex_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinSwap series with the data-carrier exclusion applied to hex (6a) scripts."""
    return _series(spark, ledger_dir, "coinswap_hex")


def coinjoin_documented(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinJoin series by raw input and output row counts."""
    return _series(spark, ledger_dir, "coinjoin_documented")


def coinshuffle_documented(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinShuffle series by raw row counts and plain sample variation."""
    return _series(spark, ledger_dir, "coinshuffle_documented")


def stealth_documented(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Stealth series by the 6a26 prefix at any length."""
    return _series(spark, ledger_dir, "stealth_documented")


def data_carrier_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Transactions embedding data (6a script or OP_RETURN text) per period."""
    return _series(spark, ledger_dir, "data_carrier")


def adoption_study(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The four study series in one long frame."""
    return study.adoption_study(_ledger(spark, ledger_dir))


def active_periods(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Study rows of periods with at least one match."""
    return series.active_periods(adoption_study(spark, ledger_dir))


def detector_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per detector: summed matches and transactions."""
    return series.detector_totals(adoption_study(spark, ledger_dir))


def detector_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per detector: totals, blocks, matches per block and overall ratio."""
    return series.detector_summary(adoption_study(spark, ledger_dir))


def summary_report(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Printable summary lines per detector."""
    return series.summary_report(series.detector_summary(adoption_study(spark, ledger_dir)))


def tx_detector_flags(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per placed (period, txid) with a flag per study detector."""
    return study.tx_detector_flags(_ledger(spark, ledger_dir))


def detector_overlap(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period: transactions per combination of study detectors."""
    return study.detector_overlap(study.tx_detector_flags(_ledger(spark, ledger_dir)))


def detector_matches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every (detector, period, txid) match, for manual review."""
    return study.detector_matches(_ledger(spark, ledger_dir))


def embedding_false_positives(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per detector and period: matches with and without embedded data."""
    return study.embedding_false_positives(_ledger(spark, ledger_dir))


def detector_agreement(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per detector pair and period: both, only the implemented, only the written version."""
    return study.detector_agreement(_ledger(spark, ledger_dir))


def variation_form_comparison(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period: CoinSwap and CoinShuffle counts under three deviation forms."""
    return study.variation_form_comparison(_ledger(spark, ledger_dir))


def multisig_2of2(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Outpoints recognised as bare 2-of-2 multisig, by locking or unlocking script."""
    from utxoscope.operators.multisig import multisig_outpoints
    ledger = _ledger(spark, ledger_dir)
    return multisig_outpoints(ledger.tx_out, ledger.tx_in)


def multisig_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Transactions creating a 2-of-2 multisig output per period, normalised by volume."""
    from utxoscope.operators.custom import custom_detector
    from utxoscope.operators.multisig import multisig_outpoints
    ledger = _ledger(spark, ledger_dir)
    txids = multisig_outpoints(ledger.tx_out, ledger.tx_in).select("txid")
    return custom_detector(ledger, "multisig_2of2", txids).drop("detector")


def unresolved_inputs_by_period(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period: inputs of placed transactions, coinbase inputs and other unresolved inputs."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.unresolved_inputs_by_period(ledger, placement.grid_for(ledger))


def orphan_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Transactions naming a block absent from the blocks table."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.orphan_transactions(ledger, placement.grid_for(ledger))


def repeated_txids(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Txids placed in more than one block, with their heights and periods."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.repeated_txids(ledger, placement.grid_for(ledger))


def competing_blocks(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Heights held by more than one block, with each block's transaction count."""
    from utxoscope.operators import diagnostics
    return diagnostics.competing_blocks(_ledger(spark, ledger_dir))


def empty_periods(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Grid periods without placed transactions, which vanish from every series."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.empty_periods(spark, ledger, placement.grid_for(ledger))


def stealth_script_census(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period: placed outputs in each near-stealth script shape."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.stealth_script_census(ledger, placement.grid_for(ledger))


def period_output_value(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period: total output value of placed transactions, per block and per transaction."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.period_output_value(ledger, placement.grid_for(ledger))


# ---- time axis and events --------------------------------------------------------------

def dated_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Study rows with the UTC clock span of each period."""
    from utxoscope.operators import events
    ledger = _ledger(spark, ledger_dir)
    grid = placement.grid_for(ledger)
    return events.dated_series(study.adoption_study(ledger, grid=grid), ledger.blocks, grid)


def _annotated(ledger: Ledger, grid) -> DataFrame:
    from utxoscope.operators import events
    if ledger.events is None:
        raise ValueError("the ledger folder holds no chain_events table")
    stats = placement.period_stats(ledger, grid=grid).select("start_block")
    periods = stats.join(events.period_times(ledger.blocks, grid), "start_block", "inner")
    return events.annotate_events(ledger.events, periods)


def annotate_events(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each dated outside event attached to the period it falls in."""
    ledger = _ledger(spark, ledger_dir, events=True)
    return _annotated(ledger, placement.grid_for(ledger))


def event_impact(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Pooled match ratio in the four periods before each event and from its period on."""
    from utxoscope.operators import events
    ledger = _ledger(spark, ledger_dir, events=True)
    grid = placement.grid_for(ledger)
    return events.event_impact(_annotated(ledger, grid), study.adoption_study(ledger, grid=grid))


def event_significance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Whether the changes of adoption at outside events are larger than chance."""
    from utxoscope.operators import events
    ledger = _ledger(spark, ledger_dir, events=True)
    grid = placement.grid_for(ledger)
    return events.event_significance(_annotated(ledger, grid), checkpointed(study.adoption_study(ledger, grid=grid)))


def adoption_phases(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The three phases that fit each detector's history best, with the outside event nearest to each turn."""
    from utxoscope.operators import events
    ledger = _ledger(spark, ledger_dir, events=True)
    if ledger.events is None:
        raise ValueError("the ledger folder holds no chain_events table")
    return events.adoption_phases(checkpointed(dated_series(spark, ledger_dir)), ledger.events)


def adoption_peaks(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per detector, the three periods of highest normalised ratio."""
    from utxoscope.operators import events
    return events.adoption_peaks(adoption_study(spark, ledger_dir))


# ---- sweeps ------------------------------------------------------------------------------

def period_length_sweep(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Period statistics and the four detector counts at period lengths 144, 1008 and 2016."""
    from utxoscope.operators import sweeps
    ledger = _ledger(spark, ledger_dir)
    return sweeps.period_length_sweep(ledger, placement.grid_for(ledger))


def variation_threshold_sweep(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinSwap and CoinShuffle match totals over a grid of variation thresholds."""
    from utxoscope.operators import sweeps
    ledger = _ledger(spark, ledger_dir)
    return sweeps.variation_threshold_sweep(transaction_features(ledger, placement.grid_for(ledger)))


def coinjoin_size_sweep(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """CoinJoin match totals as the minimum number of output addresses varies."""
    from utxoscope.operators import sweeps
    ledger = _ledger(spark, ledger_dir)
    return sweeps.coinjoin_size_sweep(transaction_features(ledger, placement.grid_for(ledger)))


# ---- caller-supplied rules ----------------------------------------------------------------

def custom_detector(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Example caller rule: transactions with at least 10 outputs, all of equal value.

    Shows a predicate over the feature frame going through the standard series.
    """
    from utxoscope.operators.custom import custom_detector as run
    rule = (F.col("output_count") >= 10) & (F.col("value_range") == 0)
    return run(_ledger(spark, ledger_dir), "equal_value_fanout", rule)


def custom_period_metric(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Example caller metric: total output value of each period's distinct transactions."""
    from utxoscope.operators.custom import custom_period_metric as run
    ledger = _ledger(spark, ledger_dir)
    return run(ledger, "output_value", ledger.tx_out, F.sum("value"))


# ---- ingest and merge -------------------------------------------------------------------

def ledger_ingest(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per table: rows read, distinct valid rows kept and invalid rows rejected."""
    from utxoscope.sources.ingest import ledger_ingest_counts
    return ledger_ingest_counts(spark, ledger_dir)


# ---- approximate variants -----------------------------------------------------------------

def period_stats_approx(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Period statistics with sketch-based distinct transaction counts."""
    from utxoscope.operators import approx
    ledger = _ledger(spark, ledger_dir)
    return approx.period_stats_approx(ledger, placement.grid_for(ledger))


def adoption_approx(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The four study series with sketch-based counts."""
    from utxoscope.operators import approx
    ledger = _ledger(spark, ledger_dir)
    return approx.adoption_approx(ledger, placement.grid_for(ledger))


def detector_tuning(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Thresholds of three detectors, moved round by round to what fits the inspected transactions best."""
    from utxoscope.operators.tuning import tune_detectors
    ledger = _ledger(spark, ledger_dir)
    labels = spark.read.parquet(f"{ledger_dir}/tx_labels.parquet")
    return tune_detectors(transaction_features(ledger, placement.grid_for(ledger)), labels)


def stealth_rule_rounds(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Successive stealth rules (any carrier, 6a26 prefix, exact marker shapes) over the ledger, scored where inspected."""
    from utxoscope.operators.tuning import stealth_rounds, tuning_rounds, with_label
    ledger = _ledger(spark, ledger_dir)
    labels = spark.read.parquet(f"{ledger_dir}/tx_labels.parquet")
    features = with_label(transaction_features(ledger, placement.grid_for(ledger)), labels, "stealth")
    return tuning_rounds(features, stealth_rounds(), F.col("label"))


def address_reuse_by_period(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period: outputs, distinct and reused addresses, and the busiest address's share."""
    from utxoscope.operators import diagnostics
    ledger = _ledger(spark, ledger_dir)
    return diagnostics.address_reuse_by_period(ledger, placement.grid_for(ledger))


def coinswap_documented(spark: SparkSession, ledger_dir: str, max_gap: int = 10) -> DataFrame:
    """Transactions per period meeting the written CoinSwap criterion, normalised by volume.

    A match pairs one of its 2-of-2 outputs with a 2-of-2 output of a transaction it is not
    linked to by a spend, at most ``max_gap`` heights away and within 15 percent in value;
    neither transaction carries data.
    """
    from utxoscope.operators.custom import custom_detector
    from utxoscope.operators.swap_pairing import swap_matches
    ledger = _ledger(spark, ledger_dir)
    return custom_detector(ledger, "coinswap_documented", swap_matches(ledger, max_gap)).drop("detector")


# ---- what happens to coins ----------------------------------------------------------------

def spent_coin_age(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period, how long coins rested before CoinJoins and other transactions spent them."""
    from utxoscope.operators import coins
    ledger = _ledger(spark, ledger_dir)
    return coins.spent_coin_age(ledger, placement.grid_for(ledger))


def postmix_spending(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per period, what becomes of the outputs of CoinJoins."""
    from utxoscope.operators import coins
    ledger = _ledger(spark, ledger_dir)
    return coins.postmix_spending(ledger, placement.grid_for(ledger))


def corrected_adoption(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The four series after removing matches that merely embed data, inscriptions included."""
    from utxoscope.operators import coins
    ledger = _ledger(spark, ledger_dir)
    witnesses = spark.read.parquet(f"{ledger_dir}/tx_witness.parquet")
    return coins.corrected_adoption(ledger, witnesses, placement.grid_for(ledger))


# ---- owners and trails ---------------------------------------------------------------------

def address_clusters(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every address with its owner, as joint spending shows it."""
    from utxoscope.operators import clusters
    ledger = _ledger(spark, ledger_dir)
    return clusters.address_clusters(ledger, placement.grid_for(ledger))


def coinjoin_anonymity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How many owners stand behind the equal outputs of each CoinJoin, and how many outputs lead back to who paid in."""
    from utxoscope.operators import clusters
    ledger = _ledger(spark, ledger_dir)
    return clusters.coinjoin_anonymity(ledger, placement.grid_for(ledger))


def coinjoin_linkability(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Which inputs and outputs of each CoinJoin have one owner, as their amounts alone tell."""
    from utxoscope.operators import linkability
    ledger = _ledger(spark, ledger_dir)
    return linkability.coinjoin_linkability(ledger, placement.grid_for(ledger))


def mixed_coin_distance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Transactions that mixed coins have reached, with the fewest spends since the mixing and the value resting there."""
    from utxoscope.operators import clusters
    ledger = _ledger(spark, ledger_dir)
    return clusters.mixed_coin_distance(ledger, placement.grid_for(ledger))


def protocol_scores(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Which protocol every transaction most probably uses, learned from inspected ones."""
    from utxoscope.operators import protocol_scores as scores
    ledger = _ledger(spark, ledger_dir)
    labels = spark.read.parquet(f"{ledger_dir}/tx_labels.parquet")
    return scores.protocol_scores(ledger, labels, placement.grid_for(ledger))
