-- The failures of the gate's checks and of two further ones, per table, with the keys of two landed tables.
WITH checks(check_name, table_name, failures) AS (
    SELECT 'duplicate_keys', table_name, duplicate_keys FROM {{duplicate_audit}}
    UNION ALL
    SELECT 'duplicate_keys', 'pitch_feed', count(*)
    FROM (SELECT 1 FROM pitch_feed GROUP BY game_pk, at_bat_number, pitch_number, landed_at HAVING count(*) > 1)
    UNION ALL
    SELECT 'duplicate_keys', 'injury_payloads', count(*)
    FROM (SELECT 1 FROM injury_payloads GROUP BY season, loaddate, team HAVING count(*) > 1)
    UNION ALL
    SELECT check_name, 'pitches', failing_rows FROM {{quality_gate}} WHERE check_name != 'duplicate_keys'
    UNION ALL
    SELECT 'days_loaded', 'pitches', count(*) FROM {{unloaded_dates}}
    UNION ALL
    SELECT 'seasons_present', 'injuries', 5 - count(DISTINCT season) FROM injuries WHERE season BETWEEN 2020 AND 2024
)
SELECT
    *, failures = 0 AS passed,
    (SELECT 5 - count(DISTINCT check_name) FROM checks WHERE failures > 0) || ' out of 5 tests passed.' AS summary
FROM checks
