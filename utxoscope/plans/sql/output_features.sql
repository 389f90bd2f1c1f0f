-- Per txid over all output rows: rows, distinct addresses, mean, population deviation, range.
SELECT txid, count(*) AS output_count, count(DISTINCT address) AS output_addresses,
       avg(value) AS value_mean, stddev_pop(value) AS value_stddev_pop,
       CAST(max(value) - min(value) AS BIGINT) AS value_range
FROM tx_out GROUP BY txid
