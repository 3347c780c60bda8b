-- Stored regular-season pitches against the published totals, for the years of both.
SELECT year, control_count, actual_count, control_count = actual_count AS passed
FROM (SELECT year, sum(totals.pitches)::BIGINT AS control_count FROM {{extract_year_totals}} AS totals GROUP BY year)
JOIN (SELECT game_year AS year, pitch_count AS actual_count FROM {{pitches_by_year}}) USING (year)
ORDER BY year
