-- The column entries of every spec that is an object of objects; one row of nulls if it has none.
WITH objects AS MATERIALIZED (
    SELECT id, try_cast(source_tables AS JSON) AS spec
    FROM day_gen_visits_config WHERE json_type(spec) = 'OBJECT'
), spec_tables AS (
    SELECT id, unnest(json_keys(spec)) AS source_table, unnest(json_extract(spec, '$.*')) AS body,
           generate_subscripts(json_keys(spec), 1) AS table_no
    FROM objects
), entries AS (
    SELECT id, source_table, table_no, unnest(json_keys(body)) AS source_column,
           unnest(json_extract(body, '$.*')) AS attributes,
           generate_subscripts(json_keys(body), 1) AS column_no
    FROM spec_tables
)
SELECT * EXCLUDE (spec), source_table || '_' || source_column AS pool_column
FROM objects LEFT JOIN entries USING (id)
WHERE id NOT IN (SELECT id FROM spec_tables WHERE json_type(body) IS DISTINCT FROM 'OBJECT')
