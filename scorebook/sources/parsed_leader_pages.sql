-- Every leaderboard page with the entries of its script's array.
WITH scripts AS (SELECT *, regexp_extract(html, 'var data = (\[.*\]);', 1) AS data FROM leader_pages),
arrays AS (SELECT *, CASE WHEN json_valid(data) THEN json_extract(data, '$[*]') END AS entries FROM scripts),
entries AS (SELECT page_id, unnest(entries) AS entry FROM arrays),
fields AS (SELECT page_id, entry, unnest(json_keys(entry)) AS name FROM entries),
invalid AS (
    SELECT page_id FROM entries WHERE NOT coalesce((entry ->> 'player_id') SIMILAR TO '-?\d+(\.0)?', false)
    UNION
    SELECT page_id FROM fields
    WHERE name <> 'player_name' AND (entry ->> ('/' || name)) NOT SIMILAR TO '-?\d*\.?\d+([eE][+-]?\d+)?'
)
SELECT
    page_id, team, season, url, fetched_at, entries,
    entries IS NOT NULL AND page_id NOT IN (FROM invalid) AS readable,
    row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_latest
FROM arrays
