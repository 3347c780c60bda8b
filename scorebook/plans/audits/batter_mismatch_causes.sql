-- The batter mismatches of 2023, recounted by distinct pitch keys.
WITH recounts AS (
    SELECT
        batter,
        count(DISTINCT (game_pk, at_bat_number, pitch_number)) FILTER (description = 'hit_into_play') AS in_play,
        count(DISTINCT (game_pk, at_bat_number, pitch_number))
            FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hits
    FROM pitches
    WHERE game_year = 2023 AND game_type = 'R'
    GROUP BY batter
)
SELECT
    player_id, diff,
    coalesce(in_play, 0) - b_hit_into_play_control AS in_play_gap,
    coalesce(hits, 0) - hit_control AS hit_gap,
    CASE
        WHEN (player_id IN (SELECT player_id FROM {{extract_leaderboards}} WHERE season = 2023)) IS NOT TRUE
            THEN 'not_published'
        WHEN hits IS NULL THEN 'not_loaded'
        WHEN in_play_gap = 0 AND hit_gap = 0 THEN 'duplicates'
        ELSE 'other'
    END AS cause
FROM {{reconcile_batter_counts}} LEFT JOIN recounts ON batter IS NOT DISTINCT FROM player_id
