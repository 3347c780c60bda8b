-- The injury keys whose rows the refresh of 2024-09-02 adds, removes or changes, loaddate aside.
WITH sides AS (
    SELECT *, (retrodate, eligibledate, returndate, playername, pos, status, team_code, latestupdate) AS content
    FROM (SELECT *, false AS is_new FROM injuries UNION ALL BY NAME SELECT *, true AS is_new FROM {{refresh_injuries}})
)
SELECT
    playerid, season, date, injurysurgery,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN NOT bool_or(is_new) THEN 'removed' ELSE 'changed' END AS change,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
FROM sides
GROUP BY playerid, season, date, injurysurgery
HAVING list(content ORDER BY content) FILTER (is_new)
    IS DISTINCT FROM list(content ORDER BY content) FILTER (NOT is_new)
