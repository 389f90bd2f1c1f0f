-- Total CoinJoin matches per minimum number of distinct output addresses.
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
cj_stats AS (
    SELECT pt.start_block, pt.txid, count(DISTINCT r.prev_txid) AS f, count(DISTINCT o.address) AS a
    FROM pt JOIN resolved r ON r.txid = pt.txid JOIN tx_out o ON o.txid = pt.txid
    GROUP BY pt.start_block, pt.txid
),
minimums AS (SELECT CAST(unnest(range(2, 11)) AS INTEGER) AS m)
SELECT m AS min_outputs, (SELECT count(*) FROM cj_stats WHERE a >= m AND 2 * f >= a) AS total_matches
FROM minimums
