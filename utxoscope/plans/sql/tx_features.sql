-- The per (period, txid) feature table.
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
inf AS (SELECT txid, count(*) AS k, count(DISTINCT prev_txid) AS f, count(DISTINCT address) AS ia FROM resolved GROUP BY txid),
outf AS (
    SELECT txid, count(*) AS oc, count(DISTINCT address) AS oa, avg(value) AS mean, max(value) - min(value) AS rng,
           bool_or(script_pubkey LIKE '%OP_RETURN%') AS t, bool_or(script_pubkey LIKE '6a%') AS h,
           bool_or((script_pubkey LIKE '6a26%' AND length(script_pubkey) = 70)
                   OR ((script_pubkey LIKE '2102%' OR script_pubkey LIKE '2103%') AND length(script_pubkey) = 68)) AS s
    FROM tx_out GROUP BY txid
)
SELECT CAST(pt.start_block AS BIGINT) AS start_block, pt.txid, pt.m AS occurrences,
       coalesce(inf.k, 0) AS resolved_inputs, coalesce(inf.f, 0) AS funding_txs, coalesce(inf.ia, 0) AS input_addresses,
       coalesce(outf.oc, 0) AS output_count, coalesce(outf.oa, 0) AS output_addresses,
       outf.mean AS value_mean, CAST(outf.rng AS BIGINT) AS value_range,
       coalesce(outf.t, false) AS has_op_return_text, coalesce(outf.h, false) AS has_op_return_hex,
       coalesce(outf.s, false) AS has_stealth_script
FROM pt LEFT JOIN inf USING (txid) LEFT JOIN outf USING (txid)
