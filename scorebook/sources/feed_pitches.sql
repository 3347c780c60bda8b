-- The feed with game_date cut to a date.
SELECT * REPLACE (game_date::DATE AS game_date) FROM pitch_feed
