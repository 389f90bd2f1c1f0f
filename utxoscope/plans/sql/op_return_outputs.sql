-- Outputs whose script contains OP_RETURN text (LIKE: underscore matches any character).
SELECT txid, output_index, value, script_pubkey, 'text' AS mode FROM tx_out WHERE script_pubkey LIKE '%OP_RETURN%'
