-- The days with landed feed rows or exports but no stored pitch.
SELECT game_date, coalesce(feed_rows, 0) AS feed_rows, coalesce(export_files, 0) AS export_files
FROM (SELECT game_date, count(*) AS feed_rows FROM {{feed_pitches}} GROUP BY ALL)
FULL JOIN (SELECT export_date AS game_date, count(*) AS export_files FROM pitch_files GROUP BY ALL) USING (game_date)
WHERE game_date NOT IN (SELECT game_date FROM pitches)
ORDER BY game_date
