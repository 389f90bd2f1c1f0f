-- Per period: outputs of its distinct placed transactions, and how concentrated their addresses are.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT DISTINCT t.txid, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
rows_ AS (SELECT p.start_block, o.address FROM placed p JOIN tx_out o ON o.txid = p.txid),
per_address AS (SELECT start_block, address, count(*) AS n FROM rows_ GROUP BY start_block, address)
SELECT CAST(start_block AS BIGINT) AS start_block,
       CAST(sum(n) AS BIGINT) AS outputs,
       CAST(coalesce(sum(n) FILTER (WHERE address IS NOT NULL), 0) AS BIGINT) AS addressed_outputs,
       count(address) AS distinct_addresses,
       CAST(coalesce(sum(n) FILTER (WHERE address IS NOT NULL AND n >= 2), 0) AS BIGINT) AS reused_outputs,
       CAST(coalesce(max(n) FILTER (WHERE address IS NOT NULL), 0) AS BIGINT) AS top_address_outputs,
       CASE WHEN coalesce(sum(n) FILTER (WHERE address IS NOT NULL), 0) > 0
            THEN coalesce(max(n) FILTER (WHERE address IS NOT NULL), 0) / sum(n) FILTER (WHERE address IS NOT NULL)
       END AS top_address_share
FROM per_address GROUP BY start_block
