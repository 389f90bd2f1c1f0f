-- Every txs row whose block is known, with its height and time.
SELECT t.txid, t.block_hash, b.height, b.block_time FROM txs t JOIN blocks b ON t.block_hash = b.block_hash
