-- uses: spec_columns
WITH layouts AS (
    SELECT id, array_to_string(list_sort(list_distinct(list(pool_column) || ['id', 'pool_date'])), ',')
               AS column_names
    FROM spec_columns GROUP BY id
), history AS (
    SELECT id, day_gen_store, column_names,
           lag(column_names IGNORE NULLS) OVER (PARTITION BY day_gen_store ORDER BY dt, id) AS earlier
    FROM day_gen_visits_config LEFT JOIN layouts USING (id)
)
SELECT id, day_gen_store, column_names,
       CASE WHEN column_names IS NULL THEN 'invalid' WHEN earlier IS NULL THEN 'created'
            WHEN earlier = column_names THEN 'kept' ELSE 'recreated' END AS outcome
FROM history
