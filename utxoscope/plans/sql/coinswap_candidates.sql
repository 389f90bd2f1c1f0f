-- Placed (period, txid) pairs without an OP_RETURN-text output.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
)
SELECT DISTINCT CAST(start_block AS BIGINT) AS start_block, txid FROM placed p
WHERE NOT EXISTS (SELECT 1 FROM tx_out x WHERE x.txid = p.txid AND x.script_pubkey LIKE '%OP_RETURN%')
