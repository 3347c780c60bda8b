-- Every feed row, once.
SELECT * EXCLUDE (landed_at) FROM {{feed_pitches}}
