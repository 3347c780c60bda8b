-- The rows of each day that break each rule.
WITH failures AS (
    SELECT
        game_date,
        at_bat_number IS NULL OR pitch_number IS NULL AS key_complete,
        game_year IS DISTINCT FROM year(game_date) AS year_matches_date,
        (game_type IN ('R', 'S', 'F', 'D', 'L', 'W')) IS NOT TRUE AS known_game_type,
        batter IS NULL AS batter_present,
        (events IN ('single', 'double', 'triple', 'home_run')) IS TRUE
            AND description IS DISTINCT FROM 'hit_into_play' AS hit_is_in_play
    FROM pitches
)
SELECT game_date, rule, count(*) AS row_count, count(*) FILTER (fails) AS failing_rows, NOT bool_or(fails) AS passed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (game_date)) INTO NAME rule VALUE fails)
GROUP BY game_date, rule
