-- Per period: input rows of placed transactions, coinbase inputs, other unresolved inputs.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block),
ins AS (
    SELECT i.txid,
           i.prev_index = 4294967295 AND i.prev_txid = repeat('0', 64) AS cb,
           NOT EXISTS (SELECT 1 FROM tx_out o WHERE o.txid = i.prev_txid AND o.output_index = i.prev_index) AS unres
    FROM tx_in i
)
SELECT CAST(s.start_block AS BIGINT) AS start_block, count(i.txid) AS inputs,
       count(i.txid) FILTER (WHERE i.cb) AS coinbase, count(i.txid) FILTER (WHERE NOT i.cb AND i.unres) AS unresolved_other
FROM stats s LEFT JOIN (placed p JOIN ins i ON i.txid = p.txid) ON p.start_block = s.start_block
GROUP BY s.start_block
