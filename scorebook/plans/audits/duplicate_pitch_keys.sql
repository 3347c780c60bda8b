-- The duplicated pitch keys and their distinct rows.
SELECT
    game_pk, at_bat_number, pitch_number, count(*) AS copies, count(DISTINCT pitch) AS variants,
    min(game_date) AS first_date, max(game_date) AS last_date
FROM pitches AS pitch
GROUP BY game_pk, at_bat_number, pitch_number
HAVING count(*) > 1
