-- The newest feed row of each complete pitch key.
SELECT *
FROM {{feed_pitches}}
WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY landed_at DESC, feed_id DESC) = 1
