-- The season that each run date draws with seed 0, and its mismatching batters.
WITH draws AS (
    SELECT DISTINCT
        game_date + 1 AS run_date,
        year(run_date - INTERVAL 4 MONTHS) AS last_season,
        2017 + ('0x' || left(md5('0:' || run_date), 15))::BIGINT % (last_season - 2016) AS season
    FROM pitches
    WHERE game_date >= '2017-04-30'
)
SELECT run_date, last_season, season, count(diff) AS failing_players, count(diff) = 0 AS passed
FROM draws LEFT JOIN (SELECT * FROM {{compared_batters}} WHERE diff <> '') USING (season)
GROUP BY ALL
