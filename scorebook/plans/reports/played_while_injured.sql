-- The games in which a player appears strictly between an injury and the return.
SELECT
    playerid, date, returndate, game_pk, min(game_date) AS first_date,
    count(DISTINCT (at_bat_number, pitch_number)) AS pitch_count
FROM injuries JOIN (SELECT *, unnest([batter, pitcher]) AS playerid FROM pitches) USING (playerid)
WHERE game_date > date AND game_date < returndate
GROUP BY playerid, date, returndate, game_pk
