-- Each day's rows and filled columns once the exports' missing days are appended.
SELECT
    game_date, count(*) AS row_count, count(release_spin_rate) AS with_spin,
    count(pitcher_1) AS with_pitcher_1, count(bat_speed) AS with_bat_speed
FROM (
    SELECT * FROM pitches
    UNION ALL BY NAME
    SELECT * FROM {{load_pitch_files}} WHERE game_date IS NOT NULL AND game_date NOT IN (SELECT game_date FROM pitches)
)
GROUP BY game_date
