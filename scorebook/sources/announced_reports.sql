-- For each run date, the payloads from 2020 on that were announced on it, and whether they are sound.
SELECT
    run_date, reports.*,
    objects IS NOT NULL AND payload_id NOT IN (SELECT payload_id FROM {{typed_injuries}} WHERE malformed) AS sound
FROM {{report_bodies}} AS reports
JOIN (SELECT DISTINCT run_date, season AS report_season, replace(loaddate, '"', '') AS version FROM injury_tokens)
    USING (report_season, version)
WHERE report_season >= 2020
