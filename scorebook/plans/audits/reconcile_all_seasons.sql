-- Every batter against the leaderboards, from 2017 through 2024.
SELECT * EXCLUDE (player_name), diff = '' AS passed FROM {{compared_batters}} WHERE season BETWEEN 2017 AND 2024
