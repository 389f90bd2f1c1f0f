-- Per spending txid over resolved pairs: pairs, distinct funders, distinct spent addresses.
WITH resolved AS (
    SELECT i.txid, i.prev_txid, i.prev_index, s.address, s.value, s.script_pubkey
    FROM tx_in i JOIN tx_out s ON s.txid = i.prev_txid AND s.output_index = i.prev_index
)
SELECT txid, count(*) AS resolved_inputs, count(DISTINCT prev_txid) AS funding_txs,
       count(DISTINCT address) AS input_addresses
FROM resolved GROUP BY txid
