-- Regular-season pitches from 2020 on, seen by batters with and without an injury that season.
SELECT
    game_year, EXISTS (FROM injuries WHERE playerid = batter AND season = game_year) AS injured,
    count(DISTINCT batter) AS batters, count(*) AS pitch_count
FROM pitches
WHERE game_type = 'R' AND game_year >= 2020 AND batter IS NOT NULL
GROUP BY game_year, injured
