"""Ingest parser dumps: validate every row, quarantine failures, store clean deduplicated tables.

A row fails when a schema column is missing (NULL where a value is required) or
cannot be cast to its type, when a block hash or txid is not 64 hex characters,
when a height, value, output index or input index is negative, or when a script
is neither hex digits (either case; empty allowed) nor text starting with
``OP_RETURN``. Passing rows are stored once (exact repeats collapse); an empty
address reads as NULL. Either column spelling of the parser is accepted; a
table lacking a schema column in both spellings is refused.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.sources.ledger import ALIASES, SCHEMAS, TABLE_FILES
from utxoscope.sources.paths import path_exists

LEDGER_TABLES = ("blocks", "txs", "tx_in", "tx_out")
HEX64 = r"^[0-9a-fA-F]{64}\z"
SCRIPT_HEX = r"^[0-9a-fA-F]*\z"
NULLABLE = {"tx_out": ("address",)}
HASH_COLUMNS = ("block_hash", "txid", "prev_txid")
NON_NEGATIVE = ("height", "value", "output_index", "prev_index")
SCRIPT_COLUMNS = ("script_pubkey", "script_sig")
COUNT_COLUMNS = ("table_name", "rows_read", "rows_kept", "rows_rejected")


def _source_column(df: DataFrame, table: str, name: str) -> str:
    present = {c.lower(): c for c in df.columns}
    for candidate in (name, *ALIASES[table].get(name, ())):
        if candidate.lower() in present:
            return present[candidate.lower()]
    raise ValueError(f"table {table!r} lacks column {name!r} (accepted spellings: "
                     f"{[name, *ALIASES[table].get(name, ())]})")


def validate(df: DataFrame, table: str) -> DataFrame:
    """Typed canonical columns plus ``reason`` (empty string when the row passes)."""
    checks: list[Column] = []
    typed = {}
    for name, dtype in SCHEMAS[table]:
        raw = F.col(f"`{_source_column(df, table, name)}`")
        value = raw.try_cast(dtype) if dtype != "string" else raw.cast("string")
        typed[name] = value
        if name not in NULLABLE.get(table, ()):
            checks.append(F.when(raw.isNull(), F.lit(f"missing {name}")))
        checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"uncastable {name}")))
        if name in HASH_COLUMNS:
            checks.append(F.when(value.isNotNull() & ~value.rlike(HEX64), F.lit(f"bad {name}")))
        if name in NON_NEGATIVE:
            checks.append(F.when(value < 0, F.lit(f"negative {name}")))
        if name in SCRIPT_COLUMNS:
            checks.append(F.when(value.isNotNull() & ~(value.rlike(SCRIPT_HEX) | value.startswith("OP_RETURN")),
                                 F.lit(f"bad {name}")))
    if "address" in typed:
        typed["address"] = F.when(typed["address"] == "", F.lit(None).cast("string")).otherwise(typed["address"])
    return df.select(*[c.alias(n) for n, c in typed.items()], F.concat_ws("; ", *checks).alias("reason"))


def ingest_counts(validated: DataFrame, table: str) -> DataFrame:
    """One row: rows read, distinct passing rows kept and failing rows rejected."""
    cols = [n for n, _ in SCHEMAS[table]]
    ok = F.col("reason") == ""
    return validated.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct(F.when(ok, F.struct(*cols))).alias("rows_kept"),
        F.count_if(~ok).alias("rows_rejected"))


def with_empty_scripts(df: DataFrame) -> DataFrame:
    """CSV rows with an empty unlocking script where the field is blank.

    CSV cannot tell an empty field from a missing one; an empty script (a witness spend) is valid.
    """
    blank = [c for c in df.columns if c.lower() in ("script_sig", "scriptsig")]
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in blank}) if blank else df


def read_raw(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet",
             csv_options: dict[str, str] | None = None) -> DataFrame:
    for name in TABLE_FILES[table]:
        for candidate in (f"{name}.{fmt}", name):
            path = os.path.join(raw_dir, candidate)
            if path_exists(spark, path):
                break
        else:
            continue
        break
    else:
        path = os.path.join(raw_dir, f"{TABLE_FILES[table][0]}.{fmt}")
    if fmt == "csv":
        return with_empty_scripts(spark.read.options(**{"header": "true", **(csv_options or {})}).csv(path))
    return spark.read.format(fmt).load(path)


def ledger_ingest_counts(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Validation counts for the four tables, without writing anything."""
    frames = [ingest_counts(validate(read_raw(spark, raw_dir, t, fmt), t), t) for t in LEDGER_TABLES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def ingest_ledger(spark: SparkSession, raw_dir: str, out_dir: str, quarantine_dir: str,
                  fmt: str = "parquet", csv_options: dict[str, str] | None = None) -> DataFrame:
    """Write clean Parquet tables and quarantined rows; return the per-table counts.

    The counts are read from what was stored, and from the dump for the rows read.
    """
    counts = []
    for table in LEDGER_TABLES:
        raw = read_raw(spark, raw_dir, table, fmt, csv_options)
        checked = validate(raw, table)
        clean, rejected = os.path.join(out_dir, f"{table}.parquet"), os.path.join(quarantine_dir, table)
        checked.filter(F.col("reason") == "").drop("reason").distinct().write.mode("overwrite").parquet(clean)
        checked.filter(F.col("reason") != "").write.mode("overwrite").parquet(rejected)
        for name, rows in (("rows_read", raw), ("rows_kept", spark.read.schema(checked.drop("reason").schema).parquet(clean)),
                           ("rows_rejected", spark.read.schema(checked.schema).parquet(rejected))):
            counts.append(rows.agg(F.lit(table).alias("table_name"), F.lit(name).alias("count"), F.count("*").alias("rows")))
    totals = reduce(DataFrame.unionByName, counts).groupBy("table_name").pivot("count", COUNT_COLUMNS[1:]).agg(F.first("rows"))
    return totals.select(*COUNT_COLUMNS)


def ingest_csv(spark: SparkSession, raw_dir: str, out_dir: str, quarantine_dir: str,
               csv_options: dict[str, str] | None = None) -> DataFrame:
    """Ingest CSV dumps (header line, either spelling); empty fields read as NULL."""
    return ingest_ledger(spark, raw_dir, out_dir, quarantine_dir, fmt="csv", csv_options=csv_options)
