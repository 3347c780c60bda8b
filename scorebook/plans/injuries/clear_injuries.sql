-- The injury table's rows and columns as it is emptied and filled again.
SELECT
    stage,
    if(is_full, (SELECT count(*) FROM injuries), 0) AS row_count,
    (SELECT string_agg(name, ',' ORDER BY cid) FROM pragma_table_info('injuries')) AS column_names
FROM (
    VALUES ('before', true), ('cleared', false), ('empty_append', false), ('refilled', true)
) AS stages(stage, is_full)
