"""Build small ledgers row by row for tests. All hashes, addresses and scripts are made up."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from utxoscope.sources.ledger import COINBASE_PREV_INDEX, COINBASE_PREV_TXID, Ledger, ledger_from_frames

PLAIN_SCRIPT = "76a914" + "ab" * 20 + "88ac"


def hex64(label: str) -> str:
    """A made-up 64-character lowercase hex id derived from ``label``."""
    return hashlib.sha256(label.encode()).hexdigest()


@dataclass
class LedgerBuilder:
    blocks: list = field(default_factory=list)
    txs: list = field(default_factory=list)
    tx_in: list = field(default_factory=list)
    tx_out: list = field(default_factory=list)

    def block(self, height: int, label: str | None = None, time: int | None = None) -> str:
        block_hash = hex64(f"block:{label or height}")
        self.blocks.append((block_hash, height, time if time is not None else 1474000000 + 600 * (height - 430000)))
        return block_hash

    def funder(self, label: str, values: list[int], addresses: list[str | None] | None = None) -> str:
        """Outputs of an unplaced funding transaction, for inputs to spend."""
        txid = hex64(f"funder:{label}")
        for i, value in enumerate(values):
            address = addresses[i] if addresses else f"addr-{label}-{i}"
            self.tx_out.append((txid, i, value, address, PLAIN_SCRIPT))
        return txid

    def transaction(self, label: str, block_hashes: list[str], spends: list[tuple[str, int]],
                    values: list[int], addresses: list[str | None] | None = None,
                    scripts: list[str] | None = None) -> str:
        txid = hex64(f"tx:{label}")
        for block_hash in block_hashes:
            self.txs.append((txid, block_hash, 0))
        for prev_txid, prev_index in spends:
            self.tx_in.append((txid, prev_txid, prev_index, ""))
        for j, value in enumerate(values):
            address = addresses[j] if addresses else f"out-{label}-{j}"
            script = scripts[j] if scripts else PLAIN_SCRIPT
            self.tx_out.append((txid, j, value, address, script))
        return txid

    def standard(self, label: str, block_hashes: list[str], n_inputs: int, values: list[int], **kw) -> str:
        """A transaction whose inputs each spend their own funder with its own address."""
        spends = [(self.funder(f"{label}-{i}", [100000]), 0) for i in range(n_inputs)]
        return self.transaction(label, block_hashes, spends, values, **kw)

    def coinbase_spend(self) -> tuple[str, int]:
        return (COINBASE_PREV_TXID, COINBASE_PREV_INDEX)

    def ledger(self, spark) -> Ledger:
        return ledger_from_frames(
            spark.createDataFrame(self.blocks, "block_hash string, height bigint, block_time bigint"),
            spark.createDataFrame(self.txs, "txid string, block_hash string, lock_time bigint"),
            spark.createDataFrame(self.tx_in, "txid string, prev_txid string, prev_index bigint, script_sig string"),
            spark.createDataFrame(self.tx_out, "txid string, output_index bigint, value bigint, address string, "
                                               "script_pubkey string"),
        )
