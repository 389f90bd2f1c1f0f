-- Per table: rows read, distinct rows passing validation, rows failing it.
WITH b AS (
    SELECT *, block_hash IS NOT NULL AND height IS NOT NULL AND block_time IS NOT NULL
              AND regexp_full_match(block_hash, '[0-9a-fA-F]{64}') AND height >= 0 AS ok
    FROM blocks
),
t AS (
    SELECT *, txid IS NOT NULL AND block_hash IS NOT NULL AND lock_time IS NOT NULL
              AND regexp_full_match(txid, '[0-9a-fA-F]{64}') AND regexp_full_match(block_hash, '[0-9a-fA-F]{64}') AS ok
    FROM txs
),
i AS (
    SELECT *, txid IS NOT NULL AND prev_txid IS NOT NULL AND prev_index IS NOT NULL AND script_sig IS NOT NULL
              AND regexp_full_match(txid, '[0-9a-fA-F]{64}') AND regexp_full_match(prev_txid, '[0-9a-fA-F]{64}')
              AND prev_index >= 0
              AND (regexp_full_match(script_sig, '[0-9a-fA-F]*') OR starts_with(script_sig, 'OP_RETURN')) AS ok
    FROM tx_in
),
o AS (
    SELECT txid, output_index, value, nullif(address, '') AS address, script_pubkey,
           txid IS NOT NULL AND output_index IS NOT NULL AND value IS NOT NULL AND script_pubkey IS NOT NULL
           AND regexp_full_match(txid, '[0-9a-fA-F]{64}') AND output_index >= 0 AND value >= 0
           AND (regexp_full_match(script_pubkey, '[0-9a-fA-F]*') OR starts_with(script_pubkey, 'OP_RETURN')) AS ok
    FROM tx_out
)
SELECT 'blocks' AS table_name, count(*) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT block_hash, height, block_time FROM b WHERE ok)) AS rows_kept,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rows_rejected FROM b
UNION ALL
SELECT 'txs', count(*), (SELECT count(*) FROM (SELECT DISTINCT txid, block_hash, lock_time FROM t WHERE ok)),
       count(*) FILTER (WHERE NOT coalesce(ok, false)) FROM t
UNION ALL
SELECT 'tx_in', count(*), (SELECT count(*) FROM (SELECT DISTINCT txid, prev_txid, prev_index, script_sig FROM i WHERE ok)),
       count(*) FILTER (WHERE NOT coalesce(ok, false)) FROM i
UNION ALL
SELECT 'tx_out', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT txid, output_index, value, address, script_pubkey FROM o WHERE ok)),
       count(*) FILTER (WHERE NOT coalesce(ok, false)) FROM o
