-- Study rows with at least one match.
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
cs_hits AS (
    SELECT pt.start_block, pt.txid FROM pt
    JOIN resolved r ON r.txid = pt.txid JOIN tx_out o ON o.txid = pt.txid
    WHERE NOT EXISTS (SELECT 1 FROM tx_out x WHERE x.txid = pt.txid AND x.script_pubkey LIKE '%OP_RETURN%')
    GROUP BY pt.start_block, pt.txid
    HAVING count(DISTINCT r.address) >= 2 AND count(DISTINCT o.address) >= 2
       AND max(o.value) - min(o.value) <= 200000
       AND avg(o.value) <> 0 AND stddev_samp(o.value) / avg(o.value) < 0.15
),
cj_hits AS (
    SELECT pt.start_block, pt.txid FROM pt
    JOIN resolved r ON r.txid = pt.txid JOIN tx_out o ON o.txid = pt.txid
    GROUP BY pt.start_block, pt.txid
    HAVING count(DISTINCT o.address) >= 4 AND 2 * count(DISTINCT r.prev_txid) >= count(DISTINCT o.address)
),
csh_hits AS (
    SELECT p.start_block, p.txid FROM placed p
    JOIN resolved r ON r.txid = p.txid JOIN tx_out o ON o.txid = p.txid
    GROUP BY p.start_block, p.txid
    HAVING count(DISTINCT r.prev_txid) >= 3 AND count(DISTINCT r.prev_txid) = count(DISTINCT o.address)
       AND avg(o.value) <> 0 AND stddev_samp(o.value) / avg(o.value) < 0.0001
),
st_hits AS (
    SELECT DISTINCT pt.start_block, pt.txid FROM pt JOIN tx_out o ON o.txid = pt.txid
    WHERE (o.script_pubkey LIKE '6a26%' AND length(o.script_pubkey) = 70)
       OR ((o.script_pubkey LIKE '2102%' OR o.script_pubkey LIKE '2103%') AND length(o.script_pubkey) = 68)
),
flags AS (
    SELECT pt.start_block, pt.txid,
           cs.txid IS NOT NULL AS is_coinswap, cj.txid IS NOT NULL AS is_coinjoin,
           csh.txid IS NOT NULL AS is_coinshuffle, st.txid IS NOT NULL AS is_stealth
    FROM pt
    LEFT JOIN cs_hits cs ON cs.start_block = pt.start_block AND cs.txid = pt.txid
    LEFT JOIN cj_hits cj ON cj.start_block = pt.start_block AND cj.txid = pt.txid
    LEFT JOIN csh_hits csh ON csh.start_block = pt.start_block AND csh.txid = pt.txid
    LEFT JOIN st_hits st ON st.start_block = pt.start_block AND st.txid = pt.txid
),
per AS (
    SELECT start_block, count(*) AS total,
           count(*) FILTER (WHERE is_coinswap) AS cs, count(*) FILTER (WHERE is_coinjoin) AS cj,
           count(*) FILTER (WHERE is_coinshuffle) AS csh, count(*) FILTER (WHERE is_stealth) AS st
    FROM flags GROUP BY start_block
),
longc AS (
    SELECT 'coinswap_optimized' AS detector, start_block, total, cs AS c FROM per
    UNION ALL SELECT 'coinjoin_optimized', start_block, total, cj FROM per
    UNION ALL SELECT 'coinshuffle_optimized', start_block, total, csh FROM per
    UNION ALL SELECT 'stealthaddress_optimized', start_block, total, st FROM per
),
study AS (
    SELECT detector, CAST(start_block AS BIGINT) AS start_block,
           CAST(least(start_block + 1007, hi) AS BIGINT) AS end_block,
           CAST(c AS BIGINT) AS heuristic_count, CAST(total AS BIGINT) AS total_transactions,
           c / (least(start_block + 1007, hi) - start_block + 1) AS avg_per_block,
           total / (least(start_block + 1007, hi) - start_block + 1) AS avg_tx_per_block,
           CASE WHEN total > 0 THEN (c / (least(start_block + 1007, hi) - start_block + 1))
                / (total / (least(start_block + 1007, hi) - start_block + 1)) ELSE 0.0 END AS normalized_ratio
    FROM longc CROSS JOIN bounds
)
SELECT * FROM study WHERE heuristic_count > 0
