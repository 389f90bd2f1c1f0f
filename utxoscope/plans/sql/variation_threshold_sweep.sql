-- Total CoinSwap and CoinShuffle matches per variation threshold.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
pt AS (SELECT start_block, txid, count(*) AS m FROM placed GROUP BY start_block, txid),
resolved AS (
    SELECT i.txid, i.prev_txid, i.prev_index, s.address, s.value, s.script_pubkey
    FROM tx_in i JOIN tx_out s ON s.txid = i.prev_txid AND s.output_index = i.prev_index
),
cs_stats AS (
    SELECT pt.start_block, pt.txid, count(DISTINCT r.address) AS ia, count(DISTINCT o.address) AS oa,
           max(o.value) - min(o.value) AS rng,
           CASE WHEN avg(o.value) <> 0 THEN stddev_samp(o.value) / avg(o.value) END AS v
    FROM pt JOIN resolved r ON r.txid = pt.txid JOIN tx_out o ON o.txid = pt.txid
    WHERE NOT EXISTS (SELECT 1 FROM tx_out x WHERE x.txid = pt.txid AND x.script_pubkey LIKE '%OP_RETURN%')
    GROUP BY pt.start_block, pt.txid
),
csh_stats AS (
    SELECT p.start_block, p.txid, count(DISTINCT r.prev_txid) AS f, count(DISTINCT o.address) AS oa,
           CASE WHEN avg(o.value) <> 0 THEN stddev_samp(o.value) / avg(o.value) END AS v
    FROM placed p JOIN resolved r ON r.txid = p.txid JOIN tx_out o ON o.txid = p.txid
    GROUP BY p.start_block, p.txid
),
thresholds AS (SELECT unnest([0.00001, 0.0001, 0.001, 0.01, 0.05, 0.15, 0.3]::DOUBLE[]) AS t)
SELECT 'coinswap_optimized' AS detector, t AS threshold,
       (SELECT count(*) FROM cs_stats WHERE ia >= 2 AND oa >= 2 AND rng <= 200000 AND v < t) AS total_matches
FROM thresholds
UNION ALL
SELECT 'coinshuffle_optimized', t,
       (SELECT count(*) FROM csh_stats WHERE f >= 3 AND f = oa AND v < t)
FROM thresholds
