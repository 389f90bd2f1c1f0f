-- Distinct placed (period, txid) with the number of placements in the period.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
)
SELECT CAST(start_block AS BIGINT) AS start_block, CAST(least(start_block + 1007, hi) AS BIGINT) AS end_block,
       txid, count(*) AS occurrences
FROM placed CROSS JOIN bounds GROUP BY start_block, hi, txid
