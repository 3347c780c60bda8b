-- The batters whose counts of 2023 disagree with the leaderboards.
SELECT * EXCLUDE (season) FROM {{compared_batters}} WHERE season = 2023 AND diff <> ''
