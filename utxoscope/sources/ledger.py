"""Open the ledger tables as typed DataFrames.

A ledger is four tables a block-file parser produces (blocks, transactions,
inputs, outputs) plus an optional table of dated outside events. Parsers and
older databases spell several columns differently; the loader accepts both
spellings and always hands out the canonical names and types below, projecting
only those columns so that Parquet scans read nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.sources.paths import path_exists

# Canonical columns and Spark types of each table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "blocks": [("block_hash", "string"), ("height", "bigint"), ("block_time", "bigint")],
    "txs": [("txid", "string"), ("block_hash", "string"), ("lock_time", "bigint")],
    "tx_in": [("txid", "string"), ("prev_txid", "string"), ("prev_index", "bigint"),
              ("script_sig", "string")],
    "tx_out": [("txid", "string"), ("output_index", "bigint"), ("value", "bigint"),
               ("address", "string"), ("script_pubkey", "string")],
    "chain_events": [("event_id", "bigint"), ("label", "string"),
                     ("event_time", "timestamp"), ("note", "string")],
}

# Other spellings a parser dump or an older database may use, per canonical column.
ALIASES: dict[str, dict[str, tuple[str, ...]]] = {
    "blocks": {"block_time": ("nTime", "ntime", "time"), "block_hash": ("hash", "blockHash")},
    "txs": {"block_hash": ("hashBlock",), "lock_time": ("lockTime",)},
    "tx_in": {"prev_txid": ("hashPrevOut", "hashPrev"), "prev_index": ("indexPrevOut", "indexPrev"),
              "script_sig": ("scriptSig",)},
    "tx_out": {"output_index": ("indexOut",), "value": ("tValue",),
               "script_pubkey": ("scriptPubKey",)},
    "chain_events": {},
}

# File names under which a table may be stored, canonical name first.
TABLE_FILES: dict[str, tuple[str, ...]] = {
    "blocks": ("blocks",),
    "txs": ("txs", "transactions"),
    "tx_in": ("tx_in", "inputs"),
    "tx_out": ("tx_out", "outputs"),
    "chain_events": ("chain_events", "events"),
}

# Columns a table cannot be used without; the rest may be absent and read as NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "blocks": ("block_hash", "height"),
    "txs": ("txid", "block_hash"),
    "tx_in": ("txid", "prev_txid", "prev_index"),
    "tx_out": ("txid", "output_index", "value"),
    "chain_events": ("event_id", "label"),
}

# Names under which SQL users find the tables and their standard joins.
VIEWS = (*SCHEMAS, "tx_with_blocks", "tx_inputs_detailed", "tx_outputs_detailed")

# Marker of a coinbase input: it spends no earlier output.
COINBASE_PREV_TXID = "0" * 64
COINBASE_PREV_INDEX = 4294967295


def canonical_select(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """Rename alternative spellings, cast to canonical types and drop other columns."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in SCHEMAS[table]:
        source = None
        for candidate in (name, *ALIASES[table].get(name, ())):
            if candidate.lower() in present:
                source = present[candidate.lower()]
                break
        if source is None:
            if strict and name in REQUIRED[table]:
                raise ValueError(f"table {table!r} lacks required column {name!r}")
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(f"`{source}`").cast(dtype).alias(name))
    return df.select(*cols)


@dataclass(frozen=True)
class Ledger:
    """The ledger tables under canonical names. ``events`` may be None."""

    blocks: DataFrame
    txs: DataFrame
    tx_in: DataFrame
    tx_out: DataFrame
    events: DataFrame | None = None

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables and the three standard joins to SQL users."""
        from utxoscope.operators.placement import tx_with_blocks
        from utxoscope.operators.spends import resolve_inputs

        self.blocks.createOrReplaceTempView(f"{prefix}blocks")
        self.txs.createOrReplaceTempView(f"{prefix}txs")
        self.tx_in.createOrReplaceTempView(f"{prefix}tx_in")
        self.tx_out.createOrReplaceTempView(f"{prefix}tx_out")
        if self.events is not None:
            self.events.createOrReplaceTempView(f"{prefix}chain_events")
        tx_with_blocks(self).createOrReplaceTempView(f"{prefix}tx_with_blocks")
        resolve_inputs(self.tx_in, self.tx_out).createOrReplaceTempView(f"{prefix}tx_inputs_detailed")
        self.tx_out.createOrReplaceTempView(f"{prefix}tx_outputs_detailed")

    @contextmanager
    def views(self) -> Iterator[SparkSession]:
        """A session with the views of :meth:`register_views`; temporary views of these names are put back afterwards."""
        spark = self.blocks.sparkSession
        present = lambda: {t.name for t in spark.catalog.listTables() if t.isTemporary}
        before = {name: spark.table(name) for name in present() & set(VIEWS)}
        self.register_views()
        try:
            yield spark
        finally:
            for name in present() & set(VIEWS):
                spark.catalog.dropTempView(name)
            for name, rows in before.items():
                rows.createOrReplaceTempView(name)


def _table_path(spark: SparkSession, root: str, table: str) -> str | None:
    for name in TABLE_FILES[table]:
        for candidate in (f"{name}.parquet", name):
            path = os.path.join(root, candidate)
            if path_exists(spark, path):
                return path
    return None


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one ledger table from ``root`` (a folder of Parquet tables)."""
    path = _table_path(spark, root, table)
    if path is None:
        # The read then names the missing path.
        path = os.path.join(root, f"{TABLE_FILES[table][0]}.parquet")
    return canonical_select(spark.read.parquet(path), table)


def read_ledger(spark: SparkSession, root: str, with_events: bool = True) -> Ledger:
    """Open the ledger stored as Parquet tables under ``root``."""
    events = None
    if with_events and (_table_path(spark, root, "chain_events") is not None):
        events = read_table(spark, root, "chain_events")
    return Ledger(
        blocks=read_table(spark, root, "blocks"),
        txs=read_table(spark, root, "txs"),
        tx_in=read_table(spark, root, "tx_in"),
        tx_out=read_table(spark, root, "tx_out"),
        events=events,
    )


def ledger_from_frames(blocks: DataFrame, txs: DataFrame, tx_in: DataFrame, tx_out: DataFrame,
                       events: DataFrame | None = None) -> Ledger:
    """Build a ledger from DataFrames in any accepted spelling."""
    return Ledger(
        blocks=canonical_select(blocks, "blocks"),
        txs=canonical_select(txs, "txs"),
        tx_in=canonical_select(tx_in, "tx_in"),
        tx_out=canonical_select(tx_out, "tx_out"),
        events=None if events is None else canonical_select(events, "chain_events"),
    )
