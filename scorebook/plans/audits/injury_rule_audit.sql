-- The injury rows of each season that break each rule.
WITH failures AS (
    SELECT
        season,
        playerid IS NULL AS player_present,
        date IS NULL AS date_present,
        (injurysurgery LIKE ' %' OR injurysurgery LIKE '% ') IS TRUE AS kind_is_trimmed,
        (returndate < date) IS TRUE AS return_follows_injury,
        len([day FOR day IN [date, retrodate, eligibledate, returndate] IF abs(year(day) - season) > 2]) > 0
            AS dates_near_season
    FROM injuries
)
SELECT season, rule, count(*) AS row_count, count(*) FILTER (fails) AS failing_rows, NOT bool_or(fails) AS passed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (season)) INTO NAME rule VALUE fails)
GROUP BY season, rule
