-- The number of duplicated keys in each table.
SELECT 'pitches' AS table_name, count(*) AS duplicate_keys, count(*) = 0 AS passed FROM {{duplicate_pitch_keys}}
UNION ALL
SELECT 'injuries', count(*), count(*) = 0 FROM {{duplicate_injury_keys}}
