-- The batter counts of 2024 with the feed's new days. The inner name makes the comparison read those too.
WITH extended AS (
    SELECT * FROM pitches
    UNION ALL BY NAME
    SELECT * FROM {{feed_pitches}} WHERE game_date NOT IN (SELECT game_date FROM pitches)
)
SELECT player_id, b_hit_into_play_actual AS b_hit_into_play, hit_actual AS hit, diff
FROM (WITH pitches AS (FROM extended) FROM {{compared_batters}})
WHERE season = 2024 AND player_id IS NOT NULL
