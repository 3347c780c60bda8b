-- The changes in each player's counts from one readable fetch of a leaderboard to the next.
WITH steps AS (
    SELECT page_id, season, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id
    FROM {{parsed_leader_pages}}
    WHERE readable
    QUALIFY previous_page_id IS NOT NULL
),
sums AS (
    SELECT page_id AS summed, player_id, sum(b_hit_into_play) AS in_play, sum(hit) AS hit
    FROM {{leaderboard_entries}}
    GROUP BY ALL
)
SELECT
    page_id, player_id, previous_page_id, season,
    coalesce(later.in_play, 0) - coalesce(earlier.in_play, 0) AS in_play_change,
    coalesce(later.hit, 0) - coalesce(earlier.hit, 0) AS hit_change
FROM (FROM steps JOIN sums ON summed = page_id) AS later
FULL JOIN (FROM steps JOIN sums ON summed = previous_page_id) AS earlier
    USING (page_id, previous_page_id, season, player_id)
WHERE in_play_change <> 0 OR hit_change <> 0
