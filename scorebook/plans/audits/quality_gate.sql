-- The verdicts of the three audits, with the batter counts of 2023.
WITH checks(check_name, failing_rows, complaint) AS (
    SELECT 'duplicate_keys', count(*), 'At least one table holds a key more than once.'
    FROM {{duplicate_audit}} WHERE NOT passed
    UNION ALL
    SELECT 'year_counts', count(*), 'The stored pitches of some year don''t add up to its published total.'
    FROM {{reconcile_year_counts}} WHERE NOT passed
    UNION ALL
    SELECT 'batter_counts', count(*), 'Some batters'' counts of 2023 differ from the leaderboards.'
    FROM {{reconcile_batter_counts}}
)
SELECT
    check_name, failing_rows, failing_rows = 0 AS passed, if(passed, NULL, complaint) AS message,
    count(*) FILTER (failing_rows = 0) OVER () || ' out of 3 tests passed.' AS summary
FROM checks
