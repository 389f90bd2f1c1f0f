-- Each (input row, output row) pair on the spent outpoint.
SELECT i.txid, i.prev_txid, i.prev_index, o.address, o.value, o.script_pubkey
FROM tx_in i JOIN tx_out o ON o.txid = i.prev_txid AND o.output_index = i.prev_index
