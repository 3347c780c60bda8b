-- The injury table's seasons after the refreshes of 2024-08-26 and 2024-09-02.
WITH attempts AS (SELECT unnest([DATE '2024-08-26', DATE '2024-09-02']) AS run_date),
states AS (
    SELECT run_date AS since, season, loaddate FROM {{accepted_snapshots}} JOIN attempts USING (run_date)
    UNION ALL
    SELECT DATE '-infinity', season, loaddate FROM injuries
)
SELECT run_date, season, since = run_date AS refreshed, count(*) AS row_count, max(loaddate) AS newest_loaddate
FROM attempts JOIN states ON since = (SELECT max(since) FROM states WHERE since <= run_date)
GROUP BY ALL
