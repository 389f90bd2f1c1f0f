-- Each dated event in the period with the latest start at or before it.
WITH bounds AS (SELECT min(height) AS lo, max(height) AS hi FROM blocks),
placed AS (
    SELECT t.txid, t.block_hash, b.height, b.block_time, b.height - ((b.height - bounds.lo) % 1008) AS start_block
    FROM txs t JOIN blocks b ON t.block_hash = b.block_hash CROSS JOIN bounds
),
ptimes AS (
    SELECT b.height - ((b.height - bounds.lo) % 1008) AS start_block,
           CAST(to_timestamp(min(b.block_time)) AS TIMESTAMP) AS period_start,
           CAST(to_timestamp(max(b.block_time)) AS TIMESTAMP) AS period_end
    FROM blocks b CROSS JOIN bounds GROUP BY 1
),
periods AS (
    SELECT s.start_block, t.period_start, t.period_end
    FROM (SELECT DISTINCT start_block FROM placed) s JOIN ptimes t USING (start_block)
),
annotated AS (
    SELECT e.event_id, e.label, CAST(e.event_time AS TIMESTAMP) AS event_time, p.start_block
    FROM chain_events e ASOF JOIN periods p ON CAST(e.event_time AS TIMESTAMP) >= p.period_start
    WHERE e.event_time IS NOT NULL
      AND CAST(e.event_time AS TIMESTAMP) <= (SELECT max(period_end) FROM periods)
)
SELECT event_id, label, event_time, CAST(start_block AS BIGINT) AS start_block FROM annotated
