-- Txids placed in two or more distinct blocks.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
)
SELECT txid, count(DISTINCT block_hash) AS block_count, min(height) AS min_height, max(height) AS max_height,
       count(DISTINCT start_block) AS periods
FROM placed GROUP BY txid HAVING count(DISTINCT block_hash) >= 2
