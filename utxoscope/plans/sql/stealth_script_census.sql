-- Per period: placed outputs in each near-stealth script shape.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block)
SELECT CAST(s.start_block AS BIGINT) AS start_block,
       count(o.txid) FILTER (WHERE o.script_pubkey LIKE '6a26%' AND length(o.script_pubkey) = 70) AS d70,
       count(o.txid) FILTER (WHERE o.script_pubkey LIKE '6a26%' AND length(o.script_pubkey) = 80) AS d80,
       count(o.txid) FILTER (WHERE o.script_pubkey LIKE '6a26%' AND length(o.script_pubkey) NOT IN (70, 80)) AS d_other,
       count(o.txid) FILTER (WHERE (o.script_pubkey LIKE '2102%' OR o.script_pubkey LIKE '2103%') AND length(o.script_pubkey) = 68) AS k68,
       count(o.txid) FILTER (WHERE (o.script_pubkey LIKE '2102%' OR o.script_pubkey LIKE '2103%') AND length(o.script_pubkey) = 70
                                AND o.script_pubkey LIKE '%ac') AS k70ac
FROM stats s LEFT JOIN (placed p JOIN tx_out o ON o.txid = p.txid) ON p.start_block = s.start_block
GROUP BY s.start_block
