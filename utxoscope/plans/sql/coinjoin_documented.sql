-- Written CoinJoin criterion on raw row counts: outputs >= 4, inputs >= 1 and 2 * inputs >= outputs.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block),
ins AS (SELECT txid, count(*) AS i FROM tx_in GROUP BY txid),
outs AS (SELECT txid, count(*) AS o FROM tx_out GROUP BY txid),
hits AS (
    SELECT DISTINCT p.start_block, p.txid FROM placed p JOIN ins USING (txid) JOIN outs USING (txid)
    WHERE o >= 4 AND i >= 1 AND 2 * i >= o
),
cnt AS (SELECT start_block, count(DISTINCT txid) AS c FROM hits GROUP BY start_block),
grid AS (
    SELECT s.start_block, least(s.start_block + 1007, hi) AS end_block, s.total,
           least(s.start_block + 1007, hi) - s.start_block + 1 AS blocks, coalesce(c.c, 0) AS c
    FROM stats s CROSS JOIN bounds LEFT JOIN cnt c ON c.start_block = s.start_block
)
SELECT CAST(start_block AS BIGINT) AS start_block, CAST(end_block AS BIGINT) AS end_block,
       CAST(c AS BIGINT) AS heuristic_count, CAST(total AS BIGINT) AS total_transactions,
       c / blocks AS avg_per_block, total / blocks AS avg_tx_per_block,
       CASE WHEN total / blocks > 0 THEN (c / blocks) / (total / blocks) ELSE 0.0 END AS normalized_ratio
FROM grid
