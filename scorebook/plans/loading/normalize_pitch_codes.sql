-- The codes and seasons of each day that differ from their tidy form.
SELECT *, count(*) AS row_count
FROM (
    SELECT
        game_date,
        unnest(['game_year', 'game_type', 'description', 'events']) AS column_name,
        unnest([game_year::VARCHAR, game_type, description, events]) AS old_value,
        unnest([
            year(game_date)::VARCHAR, upper(trim(game_type)), lower(trim(description)), lower(trim(events))
        ]) AS new_value
    FROM pitches
)
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
