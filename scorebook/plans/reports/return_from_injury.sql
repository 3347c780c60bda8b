-- Each player's first game on or after a reported return.
WITH games AS (SELECT DISTINCT unnest([batter, pitcher]) AS player, game_date, game_pk FROM pitches)
SELECT playerid, returndate, game_date AS first_game_date, game_pk, game_date - returndate AS wait_days
FROM injuries LEFT JOIN games ON player = playerid AND game_date >= returndate
WHERE playerid IS NOT NULL AND returndate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY playerid, returndate ORDER BY game_date, game_pk) = 1
