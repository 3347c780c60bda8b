-- Per game with a held delivery, its held rows and keys, and the keys that are nowhere else.
WITH judged AS (SELECT * FROM pitch_feed JOIN {{publish_audited_deliveries}} USING (game_pk, landed_at)),
held AS (SELECT * FROM judged WHERE NOT published),
held_keys AS (
    SELECT DISTINCT game_pk, at_bat_number, pitch_number
    FROM held
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
),
missing_keys AS (
    SELECT * FROM held_keys
    EXCEPT SELECT game_pk, at_bat_number, pitch_number FROM judged WHERE published
    EXCEPT SELECT game_pk, at_bat_number, pitch_number FROM pitches
)
SELECT
    game_pk, count(DISTINCT landed_at) AS held_deliveries, max(landed_at) AS last_held_at, count(*) AS held_rows,
    (SELECT count(*) FROM held_keys WHERE game_pk = held.game_pk) AS held_keys,
    (SELECT count(*) FROM missing_keys WHERE game_pk = held.game_pk) AS missing_keys
FROM held
GROUP BY game_pk
