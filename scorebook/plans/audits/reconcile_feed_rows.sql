-- The pitches whose latest feed edition is missing from the table or differs from a stored row.
SELECT
    game_pk, at_bat_number, pitch_number, feed_id, count(pitch.game_date) AS stored_rows,
    if(stored_rows = 0, 'missing', 'differs') AS status,
    if(stored_rows = 0, '', concat_ws(
        ', ',
        max('game_date') FILTER (pitch.game_date IS DISTINCT FROM edition.game_date),
        max('game_year') FILTER (pitch.game_year IS DISTINCT FROM edition.game_year),
        max('game_type') FILTER (pitch.game_type IS DISTINCT FROM edition.game_type),
        max('batter') FILTER (pitch.batter IS DISTINCT FROM edition.batter),
        max('description') FILTER (pitch.description IS DISTINCT FROM edition.description),
        max('events') FILTER (pitch.events IS DISTINCT FROM edition.events),
        max('pitcher') FILTER (pitch.pitcher IS DISTINCT FROM edition.pitcher),
        max('bat_team') FILTER (pitch.bat_team IS DISTINCT FROM edition.bat_team),
        max('inning') FILTER (pitch.inning IS DISTINCT FROM edition.inning),
        max('balls') FILTER (pitch.balls IS DISTINCT FROM edition.balls),
        max('strikes') FILTER (pitch.strikes IS DISTINCT FROM edition.strikes),
        max('pitch_type') FILTER (pitch.pitch_type IS DISTINCT FROM edition.pitch_type),
        max('release_speed') FILTER (pitch.release_speed IS DISTINCT FROM edition.release_speed),
        max('release_spin_rate') FILTER (pitch.release_spin_rate IS DISTINCT FROM edition.release_spin_rate),
        max('pfx_x') FILTER (pitch.pfx_x IS DISTINCT FROM edition.pfx_x),
        max('pfx_z') FILTER (pitch.pfx_z IS DISTINCT FROM edition.pfx_z),
        max('plate_x') FILTER (pitch.plate_x IS DISTINCT FROM edition.plate_x),
        max('plate_z') FILTER (pitch.plate_z IS DISTINCT FROM edition.plate_z),
        max('launch_speed') FILTER (pitch.launch_speed IS DISTINCT FROM edition.launch_speed),
        max('launch_angle') FILTER (pitch.launch_angle IS DISTINCT FROM edition.launch_angle),
        max('des') FILTER (pitch.des IS DISTINCT FROM edition.des)
    )) AS diff
FROM {{latest_editions}} AS edition LEFT JOIN pitches AS pitch USING (game_pk, at_bat_number, pitch_number)
GROUP BY game_pk, at_bat_number, pitch_number, feed_id
HAVING stored_rows = 0 OR diff <> ''
