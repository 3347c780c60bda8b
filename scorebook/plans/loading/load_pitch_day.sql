-- The stored rows of 2024-09-01 once the feed's rows of that day are appended.
SELECT * FROM pitches WHERE game_date = '2024-09-01'
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, landed_at) FROM {{feed_pitches}} WHERE game_date = '2024-09-01'
