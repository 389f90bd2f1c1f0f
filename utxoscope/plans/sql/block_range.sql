-- Lowest and highest block height; no row when blocks is empty.
SELECT min(height) AS lo, max(height) AS hi FROM blocks HAVING count(*) > 0
