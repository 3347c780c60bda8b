-- The holes in the numbering of plate appearances and of their pitches.
WITH numbers AS (
    SELECT game_pk, 'at_bat' AS level, NULL AS within, at_bat_number AS number FROM pitches WHERE at_bat_number >= 1
    UNION
    SELECT game_pk, 'pitch', at_bat_number, pitch_number FROM pitches WHERE at_bat_number >= 1 AND pitch_number >= 1
)
SELECT
    game_pk, level, within AS at_bat_number,
    lag(number, 1, 0) OVER (PARTITION BY game_pk, within ORDER BY number) + 1 AS gap_from, number - 1 AS gap_to
FROM numbers
QUALIFY gap_from <= gap_to
