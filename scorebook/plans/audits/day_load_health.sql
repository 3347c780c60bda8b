-- Each day's duplicated keys, and the games in which most keys are duplicated.
WITH keys AS (
    SELECT game_date, game_pk, count(*) > 1 AS is_duplicated
    FROM pitches
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
    GROUP BY game_date, game_pk, at_bat_number, pitch_number
)
SELECT
    game_date, count(DISTINCT game_pk) AS games, count(DISTINCT game_pk) FILTER (share > 0.5) AS doubled_games,
    count(*) FILTER (is_duplicated) AS duplicate_keys,
    CASE
        WHEN duplicate_keys = 0 THEN 'clean'
        WHEN doubled_games = 0 THEN 'stray_repeats'
        WHEN doubled_games < games THEN 'games_resent'
        ELSE 'loaded_twice'
    END AS status
FROM (SELECT *, avg(is_duplicated::INT) OVER (PARTITION BY game_date, game_pk) AS share FROM keys)
GROUP BY game_date
