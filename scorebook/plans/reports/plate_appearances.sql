-- One row per plate appearance, with its last pitch's values and its sequence of pitch types.
SELECT
    game_pk, at_bat_number,
    last(game_date ORDER BY pitch_number) AS game_date, last(batter ORDER BY pitch_number) AS batter,
    last(pitcher ORDER BY pitch_number) AS pitcher, last(events ORDER BY pitch_number) AS events,
    count(*) AS pitch_count, string_agg(coalesce(pitch_type, '?'), '-' ORDER BY pitch_number) AS pitch_sequence
FROM (
    SELECT
        game_pk, at_bat_number, pitch_number, min(COLUMNS(['game_date', 'batter', 'pitcher', 'events', 'pitch_type']))
    FROM pitches
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
    GROUP BY game_pk, at_bat_number, pitch_number
)
GROUP BY game_pk, at_bat_number
