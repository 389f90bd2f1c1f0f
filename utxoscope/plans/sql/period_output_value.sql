-- Per period: total value of outputs at placements, per block and per distinct transaction.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block)
SELECT CAST(s.start_block AS BIGINT) AS start_block, CAST(least(s.start_block + 1007, hi) AS BIGINT) AS end_block,
       CAST(coalesce(sum(o.value), 0) AS BIGINT) AS output_value,
       coalesce(sum(o.value), 0) / (least(s.start_block + 1007, hi) - s.start_block + 1) AS value_per_block,
       coalesce(sum(o.value), 0) / s.total AS value_per_tx
FROM stats s CROSS JOIN bounds LEFT JOIN (placed p JOIN tx_out o ON o.txid = p.txid) ON p.start_block = s.start_block
GROUP BY s.start_block, s.total, hi
