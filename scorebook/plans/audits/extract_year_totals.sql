-- The Year and Pitches figures of each url's latest totals page.
WITH lines AS (
    SELECT page_id, team, cells[1] AS header, generate_subscripts(cells, 1) - 1 AS row_index, unnest(cells) AS line
    FROM {{parsed_total_pages}}
    WHERE is_latest AND readable
),
texts AS (
    SELECT *, line[list_position(header, 'Year')] AS year_text, line[list_position(header, 'Pitches')] AS count_text
    FROM lines
)
SELECT
    page_id, row_index, team,
    replace(year_text, ',', '')::BIGINT AS year, replace(count_text, ',', '')::BIGINT AS pitches
FROM texts
WHERE year_text SIMILAR TO '\d+|\d{1,3}(,\d{3})+' AND count_text SIMILAR TO '\d+|\d{1,3}(,\d{3})+'
