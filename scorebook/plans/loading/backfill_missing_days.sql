-- Each day's rows before and after the feed's missing past days are appended.
SELECT game_date, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after, count(DISTINCT game_pk) AS games
FROM (
    SELECT game_date, game_pk, true AS was_stored FROM pitches
    UNION ALL
    SELECT game_date, game_pk, false
    FROM {{feed_pitches}}
    WHERE game_date < '2024-09-02' AND game_date NOT IN (SELECT game_date FROM pitches)
)
GROUP BY game_date
