-- Each player's runs of consecutive injured days, up to the run date 2024-09-02.
WITH days AS (
    SELECT playerid, date, returndate, date + unnest(range(coalesce(returndate, '2024-09-02') - date))::INT AS day
    FROM injuries
    WHERE playerid IS NOT NULL
)
SELECT
    playerid, min(day) AS spell_start, max(day) + 1 AS spell_end, count(DISTINCT day) AS days_out,
    count(DISTINCT date) AS injury_dates, bool_or(returndate IS NULL) AS still_out
FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY playerid ORDER BY day))::INT AS run FROM days)
GROUP BY playerid, run
