-- The pitch table once the days 2024-08-19 to 2024-08-31 are replaced by the feed's latest editions.
WITH kept AS (
    SELECT * EXCLUDE (feed_id, landed_at)
    FROM {{feed_pitches}}
    WHERE game_date BETWEEN '2024-08-19' AND '2024-08-31' AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_date, game_pk, at_bat_number, pitch_number ORDER BY landed_at DESC, feed_id DESC
    )
)
SELECT * FROM pitches WHERE game_date NOT IN (SELECT game_date FROM kept)
UNION ALL BY NAME
SELECT * FROM kept
