-- The pitch keys that the feed has more than once.
SELECT
    game_pk, at_bat_number, pitch_number, count(*) AS copies,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM pitch_feed
GROUP BY game_pk, at_bat_number, pitch_number
HAVING count(*) > 1
