-- The fields of each season's report objects, with their presence and kinds of value.
WITH objects AS (SELECT report_season AS season, unnest(objects) AS item FROM {{report_bodies}}),
fields AS (
    SELECT
        season, field,
        CASE json_type(item, '/' || field)
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS kind
    FROM (SELECT *, unnest(json_keys(item)) AS field FROM objects)
)
SELECT
    season, field, replace(lower(field), '.', '_') AS column_name, count(*) AS present_count,
    (SELECT count(*) FROM objects WHERE objects.season = fields.season) - count(*) AS absent_count,
    count(*) - count(kind) AS null_count,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
FROM fields
GROUP BY season, field
