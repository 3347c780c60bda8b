-- Regular-season pitches per season.
SELECT game_year, count(*) AS pitch_count FROM pitches WHERE game_type = 'R' GROUP BY game_year
