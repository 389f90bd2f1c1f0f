-- Per period: distinct placed txids and placed rows.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
)
SELECT CAST(start_block AS BIGINT) AS start_block, count(DISTINCT txid) AS distinct_txids, count(*) AS placements FROM placed GROUP BY start_block
