-- The ten batters with the most hits in each regular season, ties included.
SELECT
    game_year, batter, count(DISTINCT (game_pk, at_bat_number)) AS hits,
    rank() OVER (PARTITION BY game_year ORDER BY hits DESC) AS hit_rank
FROM pitches
WHERE game_type = 'R' AND game_year IS NOT NULL AND batter <> 100000
    AND events IN ('single', 'double', 'triple', 'home_run')
GROUP BY game_year, batter
QUALIFY hit_rank <= 10
