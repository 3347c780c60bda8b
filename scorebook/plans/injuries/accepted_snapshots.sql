-- For each run date whose announced reports are complete and sound, the injury rows that they give.
WITH chosen AS (SELECT * FROM {{announced_reports}} WHERE report_season <= year(run_date)),
accepted AS (
    SELECT run_date FROM chosen GROUP BY run_date
    HAVING bool_and(sound) AND count(DISTINCT report_season) = year(run_date) - 2019
)
SELECT run_date, objects.* EXCLUDE (payload_id, report_season, team, version, malformed)
FROM {{typed_injuries}} AS objects JOIN chosen USING (payload_id) JOIN accepted USING (run_date)
