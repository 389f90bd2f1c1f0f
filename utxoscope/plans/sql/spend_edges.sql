-- One-hop spend edges with the number of resolved pairs and the value spent.
WITH resolved AS (
    SELECT i.txid, i.prev_txid, i.prev_index, s.address, s.value, s.script_pubkey
    FROM tx_in i JOIN tx_out s ON s.txid = i.prev_txid AND s.output_index = i.prev_index
)
SELECT prev_txid AS funding_txid, txid AS spending_txid, count(*) AS inputs, CAST(sum(value) AS BIGINT) AS value
FROM resolved GROUP BY prev_txid, txid
