-- Outputs with a stealth-marker script shape.
SELECT txid, output_index, script_pubkey,
       CASE WHEN script_pubkey LIKE '6a26%' AND length(script_pubkey) = 70 THEN 'data' ELSE 'pubkey' END AS shape
FROM tx_out
WHERE (script_pubkey LIKE '6a26%' AND length(script_pubkey) = 70)
   OR ((script_pubkey LIKE '2102%' OR script_pubkey LIKE '2103%') AND length(script_pubkey) = 68)
