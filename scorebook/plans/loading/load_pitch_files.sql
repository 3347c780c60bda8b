-- The records of the admitted CSV exports whose values all fit their columns.
WITH cells AS (
    SELECT file_id, line, unnest(names) AS name, nullif(unnest(fields), '') AS text
    FROM {{export_lines}}
    WHERE line > 1 AND len(fields) = len(names)
        AND list_contains(names, 'game_date') AND list_unique(names) = len(names)
),
records AS (
    SELECT file_id, map_from_entries(list((name, text))) AS field
    FROM cells
    GROUP BY file_id, line
    HAVING bool_and(CASE
        WHEN text IS NULL THEN true
        WHEN name = 'game_date'
            THEN text SIMILAR TO '\d{4}-\d\d-\d\d([T ].+)?' AND try_cast(text AS TIMESTAMP) IS NOT NULL
        WHEN name SIMILAR TO 'game_pk|at_bat_number|pitch_number|game_year|batter|pitcher(_1)?|inning|balls|strikes'
            THEN text SIMILAR TO '-?\d+(\.0)?'
        WHEN name SIMILAR TO 'release_speed|release_spin_rate|pfx_[xz]|plate_[xz]|launch_speed|launch_angle|bat_speed'
            THEN coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        ELSE true
    END)
)
SELECT
    file_id, field['game_pk']::BIGINT AS game_pk, field['at_bat_number']::BIGINT AS at_bat_number,
    field['pitch_number']::BIGINT AS pitch_number, left(field['game_date'], 10)::DATE AS game_date,
    field['game_year']::BIGINT AS game_year, field['game_type'] AS game_type, field['batter']::BIGINT AS batter,
    field['description'] AS description, field['events'] AS events, field['pitcher']::BIGINT AS pitcher,
    field['bat_team'] AS bat_team, field['inning']::BIGINT AS inning, field['balls']::BIGINT AS balls,
    field['strikes']::BIGINT AS strikes, field['pitch_type'] AS pitch_type,
    field['release_speed']::DOUBLE AS release_speed, field['release_spin_rate']::DOUBLE AS release_spin_rate,
    field['pfx_x']::DOUBLE AS pfx_x, field['pfx_z']::DOUBLE AS pfx_z,
    field['plate_x']::DOUBLE AS plate_x, field['plate_z']::DOUBLE AS plate_z,
    field['launch_speed']::DOUBLE AS launch_speed, field['launch_angle']::DOUBLE AS launch_angle,
    field['des'] AS des, field['pitcher_1']::BIGINT AS pitcher_1, field['bat_speed']::DOUBLE AS bat_speed
FROM records
