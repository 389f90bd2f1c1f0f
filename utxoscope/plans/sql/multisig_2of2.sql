-- Distinct outpoints that are bare 2-of-2 multisig by locking script, spending script or both.
WITH by_script AS (SELECT DISTINCT txid, output_index FROM tx_out WHERE regexp_full_match(script_pubkey, '52(210[23][0-9a-f]{64}){2}52ae')),
by_spend AS (SELECT DISTINCT prev_txid AS txid, prev_index AS output_index FROM tx_in WHERE regexp_matches(script_sig, '52(210[23][0-9a-f]{64}){2}52ae$'))
SELECT coalesce(a.txid, b.txid) AS txid, coalesce(a.output_index, b.output_index) AS output_index,
       CASE WHEN a.txid IS NOT NULL AND b.txid IS NOT NULL THEN 'both' WHEN a.txid IS NOT NULL THEN 'script' ELSE 'spend' END AS seen_in
FROM by_script a FULL OUTER JOIN by_spend b ON a.txid = b.txid AND a.output_index = b.output_index
