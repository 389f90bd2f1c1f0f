-- Transactions per period meeting the written CoinSwap criterion. A swap output is a bare
-- 2-of-2 multisig outpoint (by locking or unlocking script) with a positive value, created by a
-- placed transaction without a data-carrier output (script starting 6a), at each of its heights.
-- A transaction matches when one of its swap outputs pairs with a swap output of another
-- transaction at most 10 heights away, within 15 percent of the larger value, where neither
-- transaction spends an output of the other and they spend no outputs of the same transaction.
-- Pairs are listed explicitly here.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, b.height, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
stats AS (SELECT start_block, count(DISTINCT txid) AS total FROM placed GROUP BY start_block),
ms AS (
    SELECT txid, output_index FROM tx_out
    WHERE regexp_full_match(script_pubkey, '52(210[23][0-9a-f]{64}){2}52ae')
    UNION
    SELECT prev_txid AS txid, prev_index AS output_index FROM tx_in
    WHERE regexp_matches(script_sig, '52(210[23][0-9a-f]{64}){2}52ae$')
),
carriers AS (SELECT DISTINCT txid FROM tx_out WHERE script_pubkey LIKE '6a%'),
swap AS (
    SELECT DISTINCT o.txid, o.output_index, p.height, o.value
    FROM ms JOIN tx_out o ON o.txid = ms.txid AND o.output_index = ms.output_index
    JOIN (SELECT DISTINCT txid, height FROM placed) p ON p.txid = o.txid
    WHERE o.value > 0 AND o.txid NOT IN (SELECT txid FROM carriers)
),
links AS (
    SELECT txid AS a, prev_txid AS b FROM tx_in WHERE prev_txid <> repeat('0', 64)
    UNION
    SELECT prev_txid AS a, txid AS b FROM tx_in WHERE prev_txid <> repeat('0', 64)
),
funders AS (SELECT DISTINCT txid, prev_txid FROM tx_in WHERE prev_txid <> repeat('0', 64)),
relatives AS (
    SELECT DISTINCT f.txid AS a, g.txid AS b
    FROM funders f JOIN funders g USING (prev_txid)
    WHERE f.txid IN (SELECT txid FROM swap) AND g.txid IN (SELECT txid FROM swap)
),
matched AS (
    SELECT DISTINCT x.txid
    FROM swap x JOIN swap y
      ON x.txid <> y.txid AND abs(x.height - y.height) <= 10
     AND 100 * abs(x.value - y.value) < 15 * greatest(x.value, y.value)
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.a = x.txid AND l.b = y.txid)
      AND NOT EXISTS (SELECT 1 FROM relatives r WHERE r.a = x.txid AND r.b = y.txid)
),
hits AS (SELECT DISTINCT p.start_block, p.txid FROM placed p JOIN matched USING (txid)),
cnt AS (SELECT start_block, count(DISTINCT txid) AS c FROM hits GROUP BY start_block),
grid AS (
    SELECT s.start_block, least(s.start_block + 1007, hi) AS end_block, s.total,
           least(s.start_block + 1007, hi) - s.start_block + 1 AS blocks, coalesce(c.c, 0) AS c
    FROM stats s CROSS JOIN bounds LEFT JOIN cnt c ON c.start_block = s.start_block
)
SELECT CAST(start_block AS BIGINT) AS start_block, CAST(end_block AS BIGINT) AS end_block,
       CAST(c AS BIGINT) AS heuristic_count, CAST(total AS BIGINT) AS total_transactions,
       c / blocks AS avg_per_block, total / blocks AS avg_tx_per_block,
       CASE WHEN total / blocks > 0 THEN (c / blocks) / (total / blocks) ELSE 0.0 END AS normalized_ratio
FROM grid
