-- The exported pitches that each stored game lacks.
SELECT game_pk, count(DISTINCT (at_bat_number, pitch_number)) AS recovered_pitches
FROM {{load_pitch_files}}
SEMI JOIN pitches AS games USING (game_pk, game_date)
ANTI JOIN pitches USING (game_pk, at_bat_number, pitch_number)
WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
GROUP BY game_pk
