-- Every output at each placement of its transaction.
SELECT o.txid, o.output_index, o.value, o.address, o.script_pubkey, b.height
FROM tx_out o JOIN txs t ON t.txid = o.txid JOIN blocks b ON b.block_hash = t.block_hash
