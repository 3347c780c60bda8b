-- Each feed delivery's incomplete rows and duplicated keys.
SELECT
    game_pk, landed_at, count(*) AS row_count,
    count(*) FILTER (at_bat_number IS NULL OR pitch_number IS NULL) AS incomplete_rows,
    count(*) FILTER (nth_copy = 2) AS duplicate_keys,
    incomplete_rows = 0 AND duplicate_keys = 0 AS published
FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, landed_at, at_bat_number, pitch_number) AS nth_copy
    FROM pitch_feed
)
GROUP BY game_pk, landed_at
