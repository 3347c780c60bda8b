-- Stored regular-season pitches against the published totals, for each team and year of either.
SELECT
    team, year, control_count, actual_count,
    CASE
        WHEN control_count = actual_count THEN 'match'
        WHEN control_count <> actual_count THEN 'mismatch'
        ELSE if(control_count IS NULL, 'table_only', 'control_only')
    END AS status,
    status = 'match' AS passed
FROM (
    SELECT team, year, sum(totals.pitches)::BIGINT AS control_count FROM {{extract_year_totals}} AS totals GROUP BY ALL
)
FULL JOIN (
    SELECT bat_team AS team, game_year AS year, count(*) AS actual_count FROM pitches WHERE game_type = 'R' GROUP BY ALL
) USING (team, year)
