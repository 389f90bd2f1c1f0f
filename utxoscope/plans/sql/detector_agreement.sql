-- Per detector pair and period: transactions matching both versions, only the first, only the second.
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
io AS (
    SELECT pt.start_block, pt.txid, coalesce(i.i, 0) AS i, coalesce(o.o, 0) AS o, o.m, o.sd, coalesce(o.d26, false) AS d26
    FROM pt
    LEFT JOIN (SELECT txid, count(*) AS i FROM tx_in GROUP BY txid) i USING (txid)
    LEFT JOIN (SELECT txid, count(*) AS o, avg(value) AS m, stddev_samp(value) AS sd,
                      bool_or(script_pubkey LIKE '6a26%') AS d26 FROM tx_out GROUP BY txid) o USING (txid)
),
cshex_hits AS (
    SELECT pt.start_block, pt.txid FROM pt
    JOIN resolved r ON r.txid = pt.txid JOIN tx_out o ON o.txid = pt.txid
    WHERE NOT EXISTS (SELECT 1 FROM tx_out x WHERE x.txid = pt.txid AND x.script_pubkey LIKE '6a%')
    GROUP BY pt.start_block, pt.txid
    HAVING count(DISTINCT r.address) >= 2 AND count(DISTINCT o.address) >= 2
       AND max(o.value) - min(o.value) <= 200000
       AND avg(o.value) <> 0 AND stddev_samp(o.value) / avg(o.value) < 0.15
),
both_flags AS (
    SELECT f.start_block, f.txid, f.is_coinjoin, f.is_coinshuffle, f.is_stealth, f.is_coinswap,
           (io.o >= 4 AND io.i >= 1 AND 2 * io.i >= io.o) AS cjd,
           coalesce(io.i = io.o AND io.o >= 3 AND io.m <> 0 AND io.sd / io.m < 0.0001, false) AS cshd,
           io.d26 AS std,
           x.txid IS NOT NULL AS cshex
    FROM flags f JOIN io ON io.start_block = f.start_block AND io.txid = f.txid
    LEFT JOIN cshex_hits x ON x.start_block = f.start_block AND x.txid = f.txid
),
pairs AS (
    SELECT 'coinjoin_series/coinjoin_documented' AS pair, start_block, is_coinjoin AS a, cjd AS b FROM both_flags
    UNION ALL SELECT 'coinshuffle_series/coinshuffle_documented', start_block, is_coinshuffle, cshd FROM both_flags
    UNION ALL SELECT 'stealth_series/stealth_documented', start_block, is_stealth, std FROM both_flags
    UNION ALL SELECT 'coinswap_series/coinswap_hex_series', start_block, is_coinswap, cshex FROM both_flags
)
SELECT pair, CAST(start_block AS BIGINT) AS start_block,
       count(*) FILTER (WHERE a AND b) AS both, count(*) FILTER (WHERE a AND NOT b) AS only_a,
       count(*) FILTER (WHERE NOT a AND b) AS only_b
FROM pairs GROUP BY pair, start_block
