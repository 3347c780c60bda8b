-- The pitch table after the run of 2024-09-02, which appends the day before unless it is stored already.
SELECT * FROM pitches
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, landed_at)
FROM {{feed_pitches}}
WHERE game_date = '2024-09-01' AND game_date NOT IN (SELECT game_date FROM pitches)
