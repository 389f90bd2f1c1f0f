-- What becomes of the outputs of CoinJoins.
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
outputs AS (SELECT DISTINCT txid, output_index FROM tx_out WHERE txid IN (SELECT txid FROM hits)),
spends AS (
    SELECT DISTINCT o.txid, o.output_index, i.txid AS spender
    FROM outputs o JOIN tx_in i ON i.prev_txid = o.txid AND i.prev_index = o.output_index
),
fates AS (
    SELECT o.txid, o.output_index, CASE
        WHEN EXISTS (SELECT 1 FROM spends s JOIN hits h ON h.txid = s.spender
                     WHERE s.txid = o.txid AND s.output_index = o.output_index) THEN 'remixed'
        WHEN EXISTS (SELECT 1 FROM spends s JOIN spends other ON other.txid = s.txid AND other.spender = s.spender
                     AND other.output_index <> s.output_index
                     WHERE s.txid = o.txid AND s.output_index = o.output_index) THEN 'merged'
        WHEN EXISTS (SELECT 1 FROM spends s WHERE s.txid = o.txid AND s.output_index = o.output_index) THEN 'alone'
        ELSE 'unspent' END AS fate
    FROM outputs o
)
SELECT CAST(start_block AS BIGINT) AS start_block, count(DISTINCT h.txid) AS mixes, count(f.txid) AS outputs,
       count(*) FILTER (fate = 'remixed') AS remixed, count(*) FILTER (fate = 'merged') AS merged,
       count(*) FILTER (fate = 'alone') AS alone, count(*) FILTER (fate = 'unspent') AS unspent
FROM stats LEFT JOIN hits h USING (start_block) LEFT JOIN fates f ON f.txid = h.txid GROUP BY start_block
