-- The entries of each url's latest leaderboard page.
SELECT * EXCLUDE (is_latest, entry) FROM {{leaderboard_entries}} WHERE is_latest
