-- Each batter's stored counts beside the leaderboards' in every season of either.
SELECT
    season, player_id, player_name,
    coalesce(control.b_hit_into_play, 0) AS b_hit_into_play_control,
    coalesce(actual.b_hit_into_play, 0) AS b_hit_into_play_actual,
    coalesce(control.hit, 0) AS hit_control,
    coalesce(actual.hit, 0) AS hit_actual,
    concat_ws(
        ', ',
        if(b_hit_into_play_control <> b_hit_into_play_actual, 'b_hit_into_play', NULL),
        if(hit_control <> hit_actual, 'hit', NULL)
    ) AS diff
FROM (
    SELECT season, player_id, min(player_name) AS player_name, sum(b_hit_into_play) AS b_hit_into_play, sum(hit) AS hit
    FROM {{extract_leaderboards}}
    GROUP BY season, player_id
) AS control
FULL JOIN (SELECT * RENAME (game_year AS season) FROM {{batter_season_counts}}) AS actual USING (season, player_id)
