-- Age in blocks of the coins that CoinJoins and other transactions spend.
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
heights AS (SELECT t.txid, min(b.height) AS height FROM txs t JOIN blocks b USING (block_hash) GROUP BY t.txid),
spends AS (
    SELECT DISTINCT i.txid, i.prev_txid, i.prev_index
    FROM tx_in i JOIN tx_out o ON o.txid = i.prev_txid AND o.output_index = i.prev_index
),
ages AS (
    SELECT h.height - ((h.height - lo) % 1008) AS start_block, s.txid IN (SELECT txid FROM hits) AS is_coinjoin,
           h.height - f.height AS age
    FROM spends s JOIN heights h ON h.txid = s.txid JOIN heights f ON f.txid = s.prev_txid CROSS JOIN bounds
)
SELECT CAST(start_block AS BIGINT) AS start_block, is_coinjoin, count(*) AS inputs,
       CAST(quantile_cont(age, 0.5) AS DOUBLE) AS median_age, CAST(max(age) AS BIGINT) AS max_age
FROM ages GROUP BY ALL
