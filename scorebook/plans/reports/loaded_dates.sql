-- The stored game dates under four filters.
SELECT 'all' AS scope, game_date FROM pitches
UNION SELECT 'year', game_date FROM pitches WHERE game_year = 2023
UNION SELECT 'type', game_date FROM pitches WHERE game_type = 'R'
UNION SELECT 'year_type', game_date FROM pitches WHERE game_year = 2023 AND game_type = 'R'
ORDER BY scope, game_date
