"""Ledger tables with short keys, for work that shuffles them several times.

A transaction id is 64 hex digits and an address some 40 characters. The digits take half the room as
bytes; an address, or a node of a graph, takes eight bytes once it has a number.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.session import checkpointed
from utxoscope.sources.ledger import COINBASE_PREV_TXID, Ledger

#: First byte of packed hex digits and of any other packed text.
HEX, TEXT = b"\0", b"\1"


def packed(text: Column) -> Column:
    """``text`` as bytes, half as many if it is lower-case hex digits; different texts stay different.

    The coinbase marker keeps its digits, so that it is still found by comparison.
    """
    digits = F.unhex(text)
    return (F.when(text == COINBASE_PREV_TXID, text.cast("binary"))
            .when(F.lower(F.hex(digits)) == text, F.concat(F.lit(HEX), digits))
            .otherwise(F.concat(F.lit(TEXT), text.cast("binary"))))


def unpacked(short: Column) -> Column:
    """The text that :func:`packed` was given."""
    kind, body = F.substring(short, 1, 1), F.substring(short, 2, 2**31 - 1)
    return (F.when(kind == F.lit(HEX), F.lower(F.hex(body))).when(kind == F.lit(TEXT), body.cast("string"))
            .otherwise(short.cast("string")))


def with_packed_txids(ledger: Ledger) -> Ledger:
    """``ledger`` with the transaction ids of all tables packed."""
    return replace(ledger, txs=ledger.txs.withColumn("txid", packed(F.col("txid"))),
                   tx_in=ledger.tx_in.withColumns({c: packed(F.col(c)) for c in ("txid", "prev_txid")}),
                   tx_out=ledger.tx_out.withColumn("txid", packed(F.col("txid"))))


def numbered(values: DataFrame, ordered: bool = False) -> DataFrame:
    """The distinct values of a frame's only column, each with a ``number``; ``ordered`` numbers rise with the values."""
    distinct = values.distinct()
    return checkpointed((distinct.orderBy(*values.columns) if ordered else distinct)
                        .withColumn("number", F.monotonically_increasing_id()))


def with_numbered_addresses(ledger: Ledger) -> tuple[Ledger, DataFrame]:
    """``ledger`` with numbers for addresses and without locking scripts, and the ``address`` of each ``number``.

    The numbers have the order of the addresses, so the smallest number stands for the smallest address.
    """
    outputs = ledger.tx_out.select("txid", "output_index", "value", "address")
    known = outputs.filter(F.col("address").isNotNull())
    names = numbered(known.select("address"), ordered=True)
    short = (known.join(names, "address").select("txid", "output_index", "value", F.col("number").alias("address"))
             .unionByName(outputs.filter(F.col("address").isNull()).withColumn("address", F.lit(None).cast("bigint"))))
    return replace(ledger, tx_out=checkpointed(short).withColumn("script_pubkey", F.lit(None).cast("string"))), names
