-- Distinct (txid, block_hash) naming an unknown block, and whether the txid is placed elsewhere.
SELECT DISTINCT t.txid, t.block_hash,
       EXISTS (SELECT 1 FROM txs t2 JOIN blocks b2 ON b2.block_hash = t2.block_hash WHERE t2.txid = t.txid) AS placed_elsewhere
FROM txs t WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE b.block_hash = t.block_hash)
