-- The entries of every readable leaderboard page, latest or not.
SELECT
    *,
    (entry ->> 'player_id')::BIGINT AS player_id, entry ->> 'player_name' AS player_name,
    (entry ->> 'b_hit_into_play')::DOUBLE AS b_hit_into_play, (entry ->> 'hit')::DOUBLE AS hit
FROM (
    SELECT page_id, generate_subscripts(entries, 1) AS entry_index, team, season, is_latest, unnest(entries) AS entry
    FROM {{parsed_leader_pages}}
    WHERE readable
)
