-- Every number in the entries of each url's latest leaderboard page.
SELECT page_id, entry_index, metric, season, player_id, (entry ->> ('/' || metric))::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(entry)) AS metric FROM {{leaderboard_entries}} WHERE is_latest)
WHERE metric NOT IN ('player_id', 'player_name')
