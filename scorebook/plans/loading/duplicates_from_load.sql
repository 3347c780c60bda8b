-- The duplicated keys with a row from the load of 2024-09-01.
SELECT game_pk, at_bat_number, pitch_number, count(*) AS copies, count(feed_id) AS new_copies
FROM (FROM pitches UNION ALL BY NAME FROM {{feed_pitches}} WHERE game_date = '2024-09-01')
GROUP BY game_pk, at_bat_number, pitch_number
HAVING copies > 1 AND new_copies > 0
