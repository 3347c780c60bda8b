-- The runs of report versions that list each state of an injury.
WITH versions AS (SELECT DISTINCT report_season, team, version FROM {{report_bodies}} WHERE objects IS NOT NULL),
states AS (
    SELECT
        report_season, team, struct_pack(playerid, date, injurysurgery, status, returndate) AS state,
        list(version) AS seen
    FROM {{typed_injuries}}
    WHERE NOT malformed
    GROUP BY ALL
),
switches AS (
    SELECT report_season, team, state, version, list_contains(seen, version) AS is_listed
    FROM states JOIN versions USING (report_season, team)
    QUALIFY is_listed <> lag(is_listed, 1, false) OVER (PARTITION BY report_season, team, state ORDER BY version)
)
SELECT
    report_season AS season, team, state.*, version AS valid_from,
    lead(version) OVER (PARTITION BY report_season, team, state ORDER BY version) AS valid_to
FROM switches
QUALIFY is_listed
