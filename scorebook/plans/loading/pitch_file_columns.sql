-- The raw header names of the CSV exports, their stored names and their collisions.
WITH fields AS (
    SELECT file_id, unnest(fields) AS raw_name, unnest(names) AS stored_name FROM {{export_lines}} WHERE line = 1
),
judged AS (SELECT *, count(*) OVER (PARTITION BY file_id, stored_name) > 1 AS clashes FROM fields)
SELECT
    raw_name, stored_name,
    count(DISTINCT file_id) AS file_count, count(DISTINCT file_id) FILTER (clashes) AS clash_count,
    min(export_date) AS first_export, max(export_date) AS last_export
FROM judged JOIN pitch_files USING (file_id)
GROUP BY ALL
