-- Each pitcher's pitch mix, speed and spin per regular season.
SELECT
    pitcher, game_year, pitch_type, count(*) AS pitch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, game_year) AS usage_share,
    median(release_speed) FILTER (isfinite(release_speed)) AS median_speed,
    avg(release_spin_rate) FILTER (isfinite(release_spin_rate)) AS mean_spin
FROM pitches
WHERE game_type = 'R' AND pitcher IS NOT NULL AND game_year IS NOT NULL AND pitch_type IS NOT NULL
GROUP BY pitcher, game_year, pitch_type
