-- The feed's rows of 2024-08-24, once per file format. CSV can't tell '' from null.
WITH day AS (SELECT * EXCLUDE (landed_at) FROM {{feed_pitches}} WHERE game_date = '2024-08-24')
SELECT unnest(['json', 'parquet']) AS file_format, * FROM day
UNION ALL
SELECT 'csv', * REPLACE (
    nullif(game_type, '') AS game_type, nullif(description, '') AS description, nullif(events, '') AS events,
    nullif(bat_team, '') AS bat_team, nullif(pitch_type, '') AS pitch_type, nullif(des, '') AS des
)
FROM day
