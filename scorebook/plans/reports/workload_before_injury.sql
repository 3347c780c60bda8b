-- The pitches that each injured pitcher threw in the weeks before the injury.
SELECT
    playerid, date,
    count(*) FILTER (game_date >= date - 7) AS pitches_7d,
    count(*) FILTER (game_date >= date - 28) AS pitches_28d,
    count(DISTINCT game_pk) FILTER (game_date >= date - 28) AS games_28d,
    max(game_date) AS last_outing
FROM (SELECT DISTINCT playerid, date FROM injuries WHERE pos = 'P' AND playerid IS NOT NULL AND date IS NOT NULL)
LEFT JOIN (SELECT DISTINCT pitcher, game_date, game_pk, at_bat_number, pitch_number FROM pitches)
    ON pitcher = playerid AND game_date < date
GROUP BY playerid, date
