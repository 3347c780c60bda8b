-- Every player id of the pitches, injuries and leaderboards, with names, games and injuries.
WITH listed AS (SELECT * FROM {{extract_leaderboards}}),
played AS (
    SELECT batter AS id, true AS bats, game_pk, game_date FROM pitches
    UNION SELECT pitcher, false, game_pk, game_date FROM pitches
),
players AS (SELECT id FROM played UNION SELECT playerid FROM injuries UNION SELECT player_id FROM listed)
SELECT
    id AS player_id,
    (SELECT first(player_name ORDER BY season DESC, player_name) FROM listed
        WHERE player_id = players.id AND player_name IS NOT NULL) AS leaderboard_name,
    (SELECT first(playername ORDER BY season DESC, playername) FROM injuries
        WHERE playerid = players.id AND playername IS NOT NULL) AS injury_name,
    (SELECT min(game_date) FROM played WHERE id = players.id) AS first_game,
    (SELECT max(game_date) FROM played WHERE id = players.id) AS last_game,
    (SELECT count(DISTINCT game_pk) FROM played WHERE id = players.id AND bats) AS games_batted,
    (SELECT count(DISTINCT game_pk) FROM played WHERE id = players.id AND NOT bats) AS games_pitched,
    (SELECT count(*) FROM (SELECT DISTINCT playerid, season, date, injurysurgery FROM injuries)
        WHERE playerid = players.id) AS injury_count
FROM players
WHERE id IS NOT NULL
