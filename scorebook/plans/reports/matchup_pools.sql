-- Each season's players with the smallest id that a chain of matchups reaches.
WITH RECURSIVE links AS (
    SELECT DISTINCT game_year, unnest([batter, pitcher]) AS player_id, unnest([pitcher, batter]) AS opponent
    FROM pitches
    WHERE game_type = 'R' AND game_year IS NOT NULL AND pitcher IS NOT NULL AND batter <> 100000
),
reached AS (
    SELECT game_year, player_id, player_id AS origin FROM links
    UNION
    SELECT game_year, opponent, origin FROM reached JOIN links USING (game_year, player_id) WHERE origin < opponent
)
SELECT game_year, player_id, min(origin) AS pool_id, count(*) OVER (PARTITION BY game_year, min(origin)) AS pool_size
FROM reached
GROUP BY game_year, player_id
