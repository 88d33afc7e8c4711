SELECT day_gen_store, id, launched, extra_columns_length_limit, gen_records, dt,
       count(*) OVER (PARTITION BY day_gen_store) AS versions,
       row_number() OVER (ORDER BY dt DESC, id DESC) = 1 AS in_force
FROM day_gen_visits_config
QUALIFY row_number() OVER (PARTITION BY day_gen_store ORDER BY dt DESC, id DESC) = 1
