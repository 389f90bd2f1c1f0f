-- Distinct placed transactions per 1008-block period anchored at the lowest block height.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
per AS (SELECT start_block, count(DISTINCT txid) AS total_transactions FROM placed GROUP BY start_block)
SELECT CAST(start_block AS BIGINT) AS start_block,
       CAST(least(start_block + 1007, hi) AS BIGINT) AS end_block,
       CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(least(start_block + 1007, hi) - start_block + 1 AS BIGINT) AS blocks_in_period,
       total_transactions / (least(start_block + 1007, hi) - start_block + 1) AS avg_tx_per_block
FROM per CROSS JOIN bounds
