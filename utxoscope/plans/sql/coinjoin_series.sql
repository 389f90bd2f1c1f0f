-- CoinJoin: a resolved input, >= 4 distinct output addresses, 2 * distinct funders >= addresses.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block),
resolved AS (
    SELECT i.txid, i.prev_txid, s.address AS prev_address
    FROM tx_in i JOIN tx_out s ON s.txid = i.prev_txid AND s.output_index = i.prev_index
),
joined AS (
    SELECT p.start_block, p.txid, r.prev_txid, o.address
    FROM placed p JOIN resolved r ON r.txid = p.txid JOIN tx_out o ON o.txid = p.txid
),
hits AS (
    SELECT start_block, txid FROM joined GROUP BY start_block, txid
    HAVING count(DISTINCT address) >= 4 AND 2 * count(DISTINCT prev_txid) >= count(DISTINCT address)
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
