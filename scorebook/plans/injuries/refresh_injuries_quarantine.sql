-- What becomes of the objects of each payload announced on 2024-08-26.
SELECT
    payload_id, chosen.report_season AS season, objects IS NOT NULL AS readable,
    count(*) FILTER (NOT malformed) AS loaded,
    coalesce(any_value(len(objects)), 0) - count(malformed) AS dropped,
    count(*) FILTER (malformed) AS quarantined
FROM {{announced_reports}} AS chosen LEFT JOIN {{typed_injuries}} USING (payload_id)
WHERE run_date = '2024-08-26' AND chosen.report_season <= 2024
GROUP BY ALL
