-- The pitches of each game day by the days until they first landed.
SELECT
    game_date, delay_days, count(*) AS pitch_count, max(share) AS landed_share, delay_days > 1 AS missed_by_daily_load
FROM (
    SELECT
        game_date, min(landed_at)::DATE - game_date AS delay_days,
        cume_dist() OVER (PARTITION BY game_date ORDER BY min(landed_at)::DATE) AS share
    FROM {{feed_pitches}}
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
    GROUP BY game_date, game_pk, at_bat_number, pitch_number
)
GROUP BY game_date, delay_days
