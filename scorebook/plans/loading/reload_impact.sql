-- The keys that reloading adds to, removes from and changes in each day.
WITH reloaded AS {{reload_pitch_days}},
unequal AS (
    SELECT DISTINCT game_date, (game_pk, at_bat_number, pitch_number) AS key
    FROM ((FROM pitches EXCEPT ALL FROM reloaded) UNION ALL (FROM reloaded EXCEPT ALL FROM pitches))
),
earlier AS (
    SELECT game_date, (game_pk, at_bat_number, pitch_number) AS key, count(*) AS old_rows FROM pitches GROUP BY ALL
),
later AS (
    SELECT game_date, (game_pk, at_bat_number, pitch_number) AS key, count(*) AS new_rows FROM reloaded GROUP BY ALL
)
SELECT
    game_date,
    count(*) - count(old_rows) AS keys_added,
    count(*) - count(new_rows) AS keys_removed,
    count(old_rows + new_rows) AS keys_changed,
    sum(coalesce(new_rows, 0) - coalesce(old_rows, 0))::BIGINT AS row_change
FROM unequal LEFT JOIN earlier USING (game_date, key) LEFT JOIN later USING (game_date, key)
GROUP BY game_date
