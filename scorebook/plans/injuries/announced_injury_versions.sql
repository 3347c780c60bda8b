-- The version announced for each run date and wanted season, and its landed payloads.
WITH wanted AS (SELECT DISTINCT run_date, unnest(range(2020, year(run_date) + 1)) AS season FROM injury_tokens),
announced AS (
    SELECT DISTINCT run_date, season, replace(loaddate, '"', '') AS loaddate
    FROM injury_tokens
    WHERE injury_tokens.loaddate IS NOT NULL
)
SELECT run_date, season, loaddate, count(payload_id) AS payload_count
FROM wanted LEFT JOIN announced USING (run_date, season) LEFT JOIN injury_payloads USING (season, loaddate)
GROUP BY ALL
