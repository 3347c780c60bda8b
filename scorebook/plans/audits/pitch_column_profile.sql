-- Null and distinct counts of each pitch column per calendar year.
WITH years AS (
    SELECT year(game_date) AS year, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM pitches
    GROUP BY year
)
SELECT year, column_name, row_count, row_count - counts[1] AS null_count, counts[2] AS distinct_count
FROM (UNPIVOT years ON COLUMNS(* EXCLUDE (year, row_count)) INTO NAME column_name VALUE counts)
