-- Each batter's balls put into play and hits per regular season.
SELECT
    game_year, batter AS player_id,
    count(*) FILTER (description = 'hit_into_play') AS b_hit_into_play,
    count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hit
FROM pitches
WHERE game_type = 'R'
GROUP BY game_year, batter
