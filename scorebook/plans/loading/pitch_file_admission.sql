-- Whether each CSV export may be loaded.
SELECT
    file_id,
    CASE
        WHEN count(line) = 0 THEN 'empty'
        WHEN NOT list_contains(any_value(names), 'game_date') THEN 'no_game_date'
        WHEN list_unique(any_value(names)) < len(any_value(names)) THEN 'name_clash'
        ELSE 'admitted'
    END AS verdict,
    count(line) AS record_count,
    count(*) FILTER (len(fields) <> len(names)) AS ragged_records
FROM pitch_files LEFT JOIN (SELECT * FROM {{export_lines}} WHERE line > 1) USING (file_id)
GROUP BY file_id
