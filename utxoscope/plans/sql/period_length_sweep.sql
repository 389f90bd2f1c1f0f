-- Period totals and the four study detector counts at period lengths 144, 1008 and 2016.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
lengths AS (SELECT unnest([144, 1008, 2016]) AS len),
placed_l AS (
    SELECT l.len, t.txid, b.height - ((b.height - bounds.lo) % l.len) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds CROSS JOIN lengths l
),
pt_l AS (SELECT len, start_block, txid, count(*) AS m FROM placed_l GROUP BY len, start_block, txid),
resolved AS (
    SELECT i.txid, i.prev_txid, i.prev_index, s.address, s.value, s.script_pubkey
    FROM tx_in i JOIN tx_out s ON s.txid = i.prev_txid AND s.output_index = i.prev_index
),
cs_l AS (
    SELECT p.len, p.start_block, p.txid FROM pt_l p
    JOIN resolved r ON r.txid = p.txid JOIN tx_out o ON o.txid = p.txid
    WHERE NOT EXISTS (SELECT 1 FROM tx_out x WHERE x.txid = p.txid AND x.script_pubkey LIKE '%OP_RETURN%')
    GROUP BY p.len, p.start_block, p.txid
    HAVING count(DISTINCT r.address) >= 2 AND count(DISTINCT o.address) >= 2
       AND max(o.value) - min(o.value) <= 200000
       AND avg(o.value) <> 0 AND stddev_samp(o.value) / avg(o.value) < 0.15
),
cj_l AS (
    SELECT p.len, p.start_block, p.txid FROM pt_l p
    JOIN resolved r ON r.txid = p.txid JOIN tx_out o ON o.txid = p.txid
    GROUP BY p.len, p.start_block, p.txid
    HAVING count(DISTINCT o.address) >= 4 AND 2 * count(DISTINCT r.prev_txid) >= count(DISTINCT o.address)
),
csh_l AS (
    SELECT p.len, p.start_block, p.txid FROM placed_l p
    JOIN resolved r ON r.txid = p.txid JOIN tx_out o ON o.txid = p.txid
    GROUP BY p.len, p.start_block, p.txid
    HAVING count(DISTINCT r.prev_txid) >= 3 AND count(DISTINCT r.prev_txid) = count(DISTINCT o.address)
       AND avg(o.value) <> 0 AND stddev_samp(o.value) / avg(o.value) < 0.0001
),
st_l AS (
    SELECT DISTINCT p.len, p.start_block, p.txid FROM pt_l p JOIN tx_out o ON o.txid = p.txid
    WHERE (o.script_pubkey LIKE '6a26%' AND length(o.script_pubkey) = 70)
       OR ((o.script_pubkey LIKE '2102%' OR o.script_pubkey LIKE '2103%') AND length(o.script_pubkey) = 68)
)
SELECT CAST(p.len AS BIGINT) AS period_length, CAST(p.start_block AS BIGINT) AS start_block,
       CAST(least(p.start_block + p.len - 1, hi) AS BIGINT) AS end_block, count(*) AS total_transactions,
       count(a.txid) AS coinswap, count(b.txid) AS coinjoin, count(c.txid) AS coinshuffle, count(d.txid) AS stealth
FROM pt_l p CROSS JOIN bounds
LEFT JOIN cs_l a ON a.len = p.len AND a.start_block = p.start_block AND a.txid = p.txid
LEFT JOIN cj_l b ON b.len = p.len AND b.start_block = p.start_block AND b.txid = p.txid
LEFT JOIN csh_l c ON c.len = p.len AND c.start_block = p.start_block AND c.txid = p.txid
LEFT JOIN st_l d ON d.len = p.len AND d.start_block = p.start_block AND d.txid = p.txid
GROUP BY p.len, p.start_block, hi
