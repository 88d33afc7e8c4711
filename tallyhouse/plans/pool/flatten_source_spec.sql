-- uses: spec_columns
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY table_no, column_no))::INT AS entry_no,
       source_table, source_column, pool_column, attributes ->> 'type' AS key_role,
       attributes ->> 'data_type' AS data_type, attributes ->> 'function' AS fill_function
FROM spec_columns
QUALIFY bool_and(json_type(attributes) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY id)
