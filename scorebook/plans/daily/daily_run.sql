-- The steps of the run of 2024-09-02. The inner names make the audits read the tables as loaded.
WITH loaded AS {{pitches_after_daily_load}},
refreshed AS {{refresh_injuries}}
SELECT 'load_pitches' AS step, count(*) AS row_count, true AS passed FROM loaded
UNION ALL
SELECT 'refresh_injuries', count(*), EXISTS (FROM {{accepted_snapshots}} WHERE run_date = '2024-09-02') FROM refreshed
UNION ALL (
    WITH pitches AS (FROM loaded), injuries AS (FROM refreshed)
    SELECT 'duplicate_keys', count(*), count(*) = 0 FROM {{duplicate_audit}} WHERE NOT passed
    UNION ALL
    SELECT 'year_counts', count(*), count(*) = 0 FROM {{reconcile_year_counts}} WHERE NOT passed
    UNION ALL
    SELECT 'batter_counts', count(*), count(*) = 0 FROM {{compared_batters}} WHERE season = 2024 AND diff <> ''
)
