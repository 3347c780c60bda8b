-- The CSV records of each export as lists of fields, numbered from 1, each beside its file's stored column names.
WITH split AS (
    SELECT file_id, regexp_extract_all(body || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS records FROM pitch_files
),
numbered AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM split
),
lines AS (
    SELECT
        file_id,
        row_number() OVER (PARTITION BY file_id ORDER BY place) AS line,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
    FROM numbered
    WHERE record <> ''
)
SELECT lines.*, [replace(lower(name), '.', '_') FOR name IN header.fields] AS names
FROM lines JOIN lines AS header ON header.file_id = lines.file_id AND header.line = 1
