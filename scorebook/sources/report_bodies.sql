-- The injury payloads with their objects as a list, which is null unless the body is a JSON array of objects.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', body -> '$[*]', NULL) END AS items
    FROM injury_payloads
)
SELECT
    payload_id, season AS report_season, team, loaddate AS version,
    if(len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0, items, NULL) AS objects
FROM arrays
