-- Per period: CoinSwap and CoinShuffle counts with input-weighted, plain sample and
-- population value deviation.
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
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block),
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
inf AS (SELECT txid, count(DISTINCT prev_txid) AS f, count(DISTINCT address) AS ia FROM resolved GROUP BY txid),
outf AS (
    SELECT txid, count(*) AS n, count(DISTINCT address) AS oa, max(value) - min(value) AS rng,
           CASE WHEN count(*) > 1 AND avg(value) <> 0 THEN stddev_samp(value) / avg(value) END AS v_samp,
           CASE WHEN count(*) > 1 AND avg(value) <> 0 THEN stddev_pop(value) / avg(value) END AS v_pop,
           bool_or(script_pubkey LIKE '%OP_RETURN%') AS carrier
    FROM tx_out GROUP BY txid
),
feat AS (SELECT pt.start_block, pt.txid, inf.f, inf.ia, outf.* EXCLUDE (txid)
            FROM pt JOIN inf USING (txid) JOIN outf USING (txid)),
per AS (
    SELECT s.start_block,
           (SELECT count(*) FROM cs_hits h WHERE h.start_block = s.start_block) AS cs_w,
           (SELECT count(*) FROM feat WHERE feat.start_block = s.start_block AND NOT carrier AND ia >= 2 AND oa >= 2
                AND rng <= 200000 AND v_samp < 0.15) AS cs_s,
           (SELECT count(*) FROM feat WHERE feat.start_block = s.start_block AND NOT carrier AND ia >= 2 AND oa >= 2
                AND rng <= 200000 AND v_pop < 0.15) AS cs_p,
           (SELECT count(*) FROM csh_hits h WHERE h.start_block = s.start_block) AS csh_w,
           (SELECT count(*) FROM feat WHERE feat.start_block = s.start_block AND f >= 3 AND f = oa AND v_samp < 0.0001) AS csh_s,
           (SELECT count(*) FROM feat WHERE feat.start_block = s.start_block AND f >= 3 AND f = oa AND v_pop < 0.0001) AS csh_p
    FROM stats s
)
SELECT 'coinswap_optimized' AS detector, CAST(start_block AS BIGINT) AS start_block,
       cs_w AS weighted, cs_s AS sample, cs_p AS population FROM per
UNION ALL
SELECT 'coinshuffle_optimized', CAST(start_block AS BIGINT), csh_w, csh_s, csh_p FROM per
