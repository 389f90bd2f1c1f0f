"""Addresses of one owner, found from joint spending.

Whoever spends two outputs in one transaction holds the keys to both, so their addresses belong
together, unless the transaction mixes the coins of several people. An owner's addresses are all
those connected through any chain of such transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.periods import PeriodGrid
from utxoscope.operators import detectors as det
from utxoscope.operators.features import transaction_features
from utxoscope.operators.spends import is_coinbase, resolve_inputs
from utxoscope.session import checkpointed
from utxoscope.sources.compact import numbered, unpacked, with_numbered_addresses, with_packed_txids
from utxoscope.sources.ledger import Ledger


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of an edge ``a, b`` that is not the smallest of its component.

    Links always point from a larger node to a smaller one. Each round links the larger neighbours of a
    node to the smallest node around it, and then what a node points to with the smallest of these,
    until nothing changes. That takes few rounds even for long chains, and never brings the neighbours of
    a node together, so a hub costs as many rows as it has neighbours.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, before = checkpointed(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root")), F.bit_xor(F.xxhash64("root", "node"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        links = (both.join(least, "node").filter(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        others = (links.join(least, "node").filter(F.col("root") > F.col("least"))
                  .select(F.col("root").alias("node"), F.col("least").alias("root")))
        links = checkpointed(others.unionByName(least.withColumnRenamed("least", "root")).distinct())


def joint_spends(resolved: DataFrame, mixing: DataFrame) -> DataFrame:
    """Pairs of addresses (``a, b``) that a transaction spends together, as few as connect them all.

    ``resolved`` has ``txid`` and the spent ``address``; transactions in ``mixing`` are left out.
    """
    spent = (resolved.filter(F.col("address").isNotNull()).select("txid", "address").distinct()
             .join(mixing.select("txid").distinct(), "txid", "left_anti"))
    firsts = spent.groupBy("txid").agg(F.min("address").alias("a"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return spent.join(firsts, "txid").filter(F.col("address") != F.col("a")).select("a", F.col("address").alias("b")).distinct()


def owner_links(ledger: Ledger, grid: PeriodGrid) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Which addresses joint spending connects, and what that is found from.

    Returns the spent addresses (``txid, prev_txid, address``), the transactions that look like CoinJoins or
    CoinShuffles in any period and so connect none (``txid, is_coinjoin``), and :func:`connected_components`
    of the addresses. The inputs are resolved once for all three.
    """
    spent = checkpointed(resolve_inputs(ledger.tx_in, ledger.tx_out, columns=("address",), input_columns=("txid", "prev_txid")))
    flagged = transaction_features(ledger, grid, resolved=spent).filter(det.coinjoin() | det.coinshuffle())
    mixing = checkpointed(flagged.groupBy("txid").agg(F.bool_or(det.coinjoin()).alias("is_coinjoin")))
    return spent, mixing, connected_components(joint_spends(spent, mixing))


def address_clusters(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """One row for each address: the smallest address of its owner (``cluster``) and how many the owner has.

    Transactions that look like CoinJoins or CoinShuffles in any period join no addresses. An address
    that was never spent together with another is an owner of its own.
    """
    short, names = with_numbered_addresses(with_packed_txids(ledger))
    _, _, roots = owner_links(short, grid)
    owned = checkpointed(names.join(roots.withColumnRenamed("node", "number"), "number", "left")
                         .select("address", F.coalesce("root", "number").alias("number")))
    owners = owned.groupBy("number").agg(F.count(F.lit(1)).alias("cluster_size")).join(names.withColumnRenamed("address", "cluster"), "number")
    return owned.join(owners, "number").select("address", "cluster", "cluster_size")


def coinjoin_anonymity(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """How well the equal outputs of each CoinJoin hide one another: one row for each ``txid`` and ``value`` of at least two outputs.

    ``owners`` counts the different owners among the ``outputs``, and ``traced`` those outputs whose
    owner also paid into the CoinJoin. Owners are those of :func:`address_clusters`; an output without an
    address has an owner of its own.
    """
    short, _ = with_numbered_addresses(with_packed_txids(ledger))
    spent, mixing, roots = owner_links(short, grid)
    mixes, roots = mixing.filter("is_coinjoin").select("txid"), roots.withColumnRenamed("node", "address")
    owner = F.coalesce("root", "address").alias("cluster")
    outputs = (short.tx_out.filter(F.col("value") > 0).select("txid", "output_index", "value", "address")
               .join(mixes, "txid", "left_semi").distinct().join(roots, "address", "left").select("txid", "value", owner))
    payers = (spent.filter(F.col("address").isNotNull()).select("txid", "address").join(mixes, "txid", "left_semi").distinct()
              .join(roots, "address", "left").select("txid", owner, F.lit(True).alias("paid_in")).distinct())
    marked = outputs.join(payers, ["txid", "cluster"], "left")
    nameless = F.count_if(F.col("cluster").isNull())
    return (marked.groupBy("txid", "value")
            .agg(F.count(F.lit(1)).alias("outputs"), (F.count_distinct("cluster") + nameless).alias("owners"),
                 F.count_if(F.coalesce("paid_in", F.lit(False))).alias("traced"))
            .filter(F.col("outputs") > 1).withColumn("txid", unpacked(F.col("txid"))))


def chain_starts(edges: DataFrame) -> DataFrame:
    """For every transaction with one funder only: ``txid``, where its chain of such transactions starts, and how many spends ago.

    ``edges`` has distinct ``txid, spender``. The start is the first transaction up the chain that has no funder or
    several. Each round doubles how far all transactions look back, so a chain of a million takes twenty rounds.
    Chains that run in a circle have no start and are left out.
    """
    chains = (edges.groupBy("spender").agg(F.count(F.lit(1)).alias("_n"), F.first("txid").alias("start")).filter(F.col("_n") == 1)
              .select(F.col("spender").alias("txid"), "start", F.lit(1).cast("bigint").alias("spends")))
    chains, before = checkpointed(chains.withColumn("done", F.lit(False))), None
    while True:
        further = chains.select(F.col("txid").alias("start"), F.col("start").alias("_start"), F.col("spends").alias("_spends"), F.col("done").alias("_done"))
        chains = checkpointed(chains.join(further, "start", "left").select(
            "txid", F.when(F.col("done"), F.col("start")).otherwise(F.coalesce("_start", "start")).alias("start"),
            (F.col("spends") + F.when(F.col("done"), 0).otherwise(F.coalesce("_spends", F.lit(0)))).alias("spends"),
            (F.col("done") | F.col("_start").isNull() | F.col("_done")).alias("done")))
        open_ended = chains.filter(~F.col("done")).count()
        if open_ended in (0, before):
            return chains.filter("done").select("txid", "start", "spends")
        before = open_ended


def mixed_coin_distance(ledger: Ledger, grid: PeriodGrid) -> DataFrame:
    """How far coins are from the last CoinJoin: one row for each ``txid`` that mixed coins have reached.

    ``hops`` is the smallest number of spends from any CoinJoin (0 for one itself), and ``unspent_value`` the value
    of the transaction's outputs that nothing spends. Long chains of payments are crossed in one step; from
    there on each round follows only the coins that the last one brought nearer.
    """
    ledger = with_packed_txids(ledger)
    spent = checkpointed(resolve_inputs(ledger.tx_in, ledger.tx_out, columns=(), input_columns=("txid", "prev_txid", "prev_index")))
    # CoinJoins are told by their funders, not by the addresses that they spend.
    mixes = checkpointed(transaction_features(ledger, grid, resolved=spent.withColumn("address", F.lit(None).cast("string")))
                         .filter(det.coinjoin()).select("txid").distinct())
    moves = (spent.filter(~is_coinbase(F.col("prev_txid"), F.col("prev_index")) & (F.col("prev_txid") != F.col("txid")))
             .select(F.col("prev_txid").alias("txid"), F.col("txid").alias("spender")).distinct())
    moves = checkpointed(moves.join(mixes.withColumnRenamed("txid", "spender"), "spender", "left_anti").select("txid", "spender"))
    # Every round shuffles the moves, so they get numbers for ids.
    ids = numbered(moves.select("txid").unionByName(moves.select(F.col("spender").alias("txid"))).unionByName(mixes))
    edges = checkpointed(moves.join(ids, "txid").select(F.col("number").alias("_from"), F.col("spender").alias("txid"))
                         .join(ids, "txid").select(F.col("_from").alias("txid"), F.col("number").alias("spender")))
    chains = chain_starts(edges)
    joints = edges.join(chains.select(F.col("txid").alias("spender")), "spender", "left_anti").join(chains, "txid", "left")
    steps = checkpointed(joints.groupBy(F.coalesce("start", "txid").alias("txid"), "spender")
                         .agg((F.min(F.coalesce("spends", F.lit(0))) + 1).alias("spends")))

    frontier = reached = checkpointed(mixes.join(ids, "txid").select(F.col("number").alias("txid"), F.lit(0).cast("bigint").alias("hops")))
    while not frontier.isEmpty():
        nearer = (steps.join(frontier, "txid").groupBy(F.col("spender").alias("txid")).agg(F.min(F.col("hops") + F.col("spends")).alias("hops"))
                  .join(reached.withColumnRenamed("hops", "_hops"), "txid", "left").filter(F.col("_hops").isNull() | (F.col("hops") < F.col("_hops"))))
        frontier = checkpointed(nearer.select("txid", "hops"))
        reached = checkpointed(reached.unionByName(frontier).groupBy("txid").agg(F.min("hops").alias("hops")))
    along = chains.join(reached.withColumnRenamed("txid", "start"), "start").select("txid", (F.col("hops") + F.col("spends")).alias("hops"))
    reached = reached.unionByName(along).withColumnRenamed("txid", "number").join(ids, "number").select("txid", "hops")

    outpoint = ["txid", "output_index"]
    named = ledger.tx_in.select(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"))
    # Dealt by outpoint first, which serves both the repeats and the join.
    created = ledger.tx_out.select(*outpoint, "value").repartition(*outpoint).distinct()
    resting = (created.join(named.filter(~is_coinbase(F.col("txid"), F.col("output_index"))), outpoint, "left_anti")
               .groupBy("txid").agg(F.sum("value").alias("unspent_value")))
    return reached.join(resting, "txid", "left").select(
        unpacked(F.col("txid")).alias("txid"), "hops", F.coalesce("unspent_value", F.lit(0)).cast("bigint").alias("unspent_value"))
