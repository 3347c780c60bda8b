-- The injury table after the refresh of 2024-09-02: the new rows, or the old ones if it aborts.
WITH fresh AS (SELECT * EXCLUDE (run_date) FROM {{accepted_snapshots}} WHERE run_date = '2024-09-02')
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM injuries WHERE NOT EXISTS (FROM fresh)
