-- The injuries of the newest sound, announced report of each team and season.
SELECT * EXCLUDE (report_season, team, version, malformed)
FROM {{typed_injuries}}
WHERE payload_id IN (
    SELECT last(payload_id ORDER BY version, payload_id)
    FROM {{announced_reports}}
    WHERE sound
    GROUP BY report_season, team
)
