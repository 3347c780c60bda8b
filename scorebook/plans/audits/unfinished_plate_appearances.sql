-- The plate appearances in which no stored pitch has a result.
SELECT
    game_pk, at_bat_number, max(game_date) AS game_date, min(batter) AS batter, max(pitch_number) AS last_pitch_number
FROM pitches ANTI JOIN (FROM pitches WHERE events IS NOT NULL) USING (game_pk, at_bat_number)
WHERE at_bat_number IS NOT NULL
GROUP BY game_pk, at_bat_number
