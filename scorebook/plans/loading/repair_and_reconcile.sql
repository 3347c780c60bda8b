-- Each published year's stored pitches before and after merging the feed and dropping exact repeats.
WITH repaired AS (
    SELECT DISTINCT * FROM {{upsert_pitch_corrections}} WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
),
counts AS (
    SELECT
        year, sum(totals.pitches)::BIGINT AS control_count,
        (SELECT count(*) FROM pitches WHERE game_year = year AND game_type = 'R') AS count_before,
        (SELECT count(*) FROM repaired WHERE game_year = year AND game_type = 'R') AS count_after
    FROM {{extract_year_totals}} AS totals
    GROUP BY year
)
SELECT *, count_before = control_count AS passed_before, count_after = control_count AS passed_after FROM counts
