-- Each batter's plate appearances and hits in the 30 days up to every day played.
WITH appearances AS (
    SELECT batter, game_date, bool_or(events IN ('single', 'double', 'triple', 'home_run')) AS is_hit
    FROM pitches
    WHERE game_type = 'R' AND at_bat_number IS NOT NULL AND events IS NOT NULL
    GROUP BY batter, game_date, game_pk, at_bat_number
)
SELECT
    batter, days.game_date, count(*) AS appearances_30d, count(*) FILTER (is_hit) AS hits_30d,
    hits_30d / appearances_30d AS hit_rate_30d
FROM (SELECT DISTINCT batter, game_date FROM appearances) AS days JOIN appearances USING (batter)
WHERE days.game_date - appearances.game_date BETWEEN 0 AND 29
GROUP BY batter, days.game_date
