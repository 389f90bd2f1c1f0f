-- Sample deviation over mean of the output values repeated once per resolved input,
-- taken on the explicit join of resolved inputs and outputs.
WITH resolved AS (
    SELECT i.txid, i.prev_txid, i.prev_index, s.address, s.value, s.script_pubkey
    FROM tx_in i JOIN tx_out s ON s.txid = i.prev_txid AND s.output_index = i.prev_index
),
k AS (SELECT txid, count(*) AS k FROM resolved GROUP BY txid),
n AS (SELECT txid, count(*) AS n FROM tx_out GROUP BY txid),
v AS (
    SELECT r.txid, CASE WHEN count(*) > 1 AND avg(o.value) <> 0 THEN stddev_samp(o.value) / avg(o.value) END AS variation
    FROM resolved r JOIN tx_out o ON o.txid = r.txid GROUP BY r.txid
)
SELECT txid, k.k, n.n, v.variation FROM k JOIN n USING (txid) JOIN v USING (txid)
