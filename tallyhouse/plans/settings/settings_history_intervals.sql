WITH kept AS (
    FROM day_gen_visits_config QUALIFY id = max(id) OVER (PARTITION BY day_gen_store, dt)
), runs AS (
    SELECT day_gen_store, launched, extra_columns_length_limit, gen_records, run,
           min(dt) AS valid_from, count(*) AS versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY day_gen_store ORDER BY dt) - row_number() OVER (
            PARTITION BY day_gen_store, launched, extra_columns_length_limit, gen_records ORDER BY dt
        ) AS run
        FROM kept
    )
    GROUP BY ALL
)
SELECT day_gen_store, valid_from,
       lead(valid_from) OVER (PARTITION BY day_gen_store ORDER BY valid_from) AS valid_to,
       launched, extra_columns_length_limit, gen_records, versions
FROM runs
