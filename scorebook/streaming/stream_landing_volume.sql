-- The feed's rows per hour of landing.
SELECT
    date_trunc('hour', landed_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (landed_at::DATE > game_date + 1) AS late_rows,
    count(*) FILTER (at_bat_number IS NULL OR pitch_number IS NULL) AS incomplete_rows,
    min(game_date) AS oldest_game_date
FROM {{feed_pitches}}
GROUP BY window_start
