-- Each text in the reports' date fields, and how it parses.
WITH objects AS (SELECT unnest(objects) AS item FROM {{report_bodies}}),
fields AS (
    SELECT item, unnest(['date', 'retrodate', 'eligibledate', 'returndate']) AS field
    FROM objects
    WHERE (item ->> 'season') IS NOT NULL
),
texts AS (
    SELECT
        field, item ->> field AS raw_text,
        if(raw_text SIMILAR TO '\d\d?/\d\d?/\d\d', try_strptime(raw_text, '%m/%d/%y')::DATE, NULL) AS parsed
    FROM fields
)
SELECT
    field, raw_text,
    CASE WHEN parsed IS NOT NULL THEN 'ok' WHEN raw_text <> '' THEN 'bad' ELSE 'missing' END AS status,
    parsed, count(*) AS occurrences
FROM texts
GROUP BY ALL
