-- Blocks at heights held by two or more blocks, with their txs row counts.
WITH contested AS (SELECT height FROM blocks GROUP BY height HAVING count(*) >= 2)
SELECT b.height, b.block_hash, b.block_time, (SELECT count(*) FROM txs t WHERE t.block_hash = b.block_hash) AS tx_count
FROM blocks b JOIN contested USING (height)
