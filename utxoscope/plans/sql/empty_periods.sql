-- Grid periods from lo to hi without placed transactions.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
grid AS (SELECT g AS start_block FROM bounds, generate_series(bounds.lo, bounds.hi, 1008) AS s(g))
SELECT CAST(g.start_block AS BIGINT) AS start_block, CAST(least(g.start_block + 1007, hi) AS BIGINT) AS end_block,
       (SELECT count(DISTINCT height) FROM blocks b WHERE b.height BETWEEN g.start_block AND least(g.start_block + 1007, hi)) AS blocks_with_rows
FROM grid g CROSS JOIN bounds
WHERE NOT EXISTS (SELECT 1 FROM placed p WHERE p.start_block = g.start_block)
