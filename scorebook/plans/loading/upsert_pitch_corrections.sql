-- The pitch table once the feed's latest editions have replaced the rows of their keys.
WITH winners AS (SELECT * EXCLUDE (feed_id, landed_at) FROM {{latest_editions}})
SELECT * FROM pitches ANTI JOIN winners USING (game_pk, at_bat_number, pitch_number)
UNION ALL BY NAME
SELECT * FROM winners
