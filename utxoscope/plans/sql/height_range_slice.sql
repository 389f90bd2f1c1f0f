-- Distinct txids placed at heights 500000 to 600000 inclusive.
SELECT t.txid, min(b.height) AS min_height, max(b.height) AS max_height
FROM txs t JOIN blocks b ON t.block_hash = b.block_hash
WHERE b.height BETWEEN 500000 AND 600000 GROUP BY t.txid
