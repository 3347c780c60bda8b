-- The readable and unreadable fetches of each control url.
SELECT
    source, url, count(*) AS fetches, count(*) FILTER (NOT readable) AS unreadable_fetches,
    any_value(page_id) FILTER (is_latest) AS latest_page_id, bool_or(readable AND is_latest) AS latest_readable,
    max(fetched_at) FILTER (readable) AS last_readable_at
FROM (
    SELECT 'total_pages' AS source, * FROM {{parsed_total_pages}}
    UNION ALL BY NAME
    SELECT 'leader_pages' AS source, * FROM {{parsed_leader_pages}}
)
GROUP BY source, url
