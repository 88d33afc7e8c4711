-- uses: valid_patches
WITH based AS (
    SELECT p.*, c.id AS base_id, c.launched, c.gen_records, c.extra_columns_length_limit
    FROM valid_patches p JOIN day_gen_visits_config c USING (day_gen_store)
    WHERE c.dt <= p.received_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.dt DESC, c.id DESC) = 1
), applied AS (
    SELECT request_id, base_id,
           coalesce(last_value(new_launched IGNORE NULLS) OVER since_base, launched) AS launched,
           coalesce(last_value(new_gen_records IGNORE NULLS) OVER since_base, gen_records) AS gen_records,
           extra_columns_length_limit
    FROM based
    WINDOW since_base AS (PARTITION BY base_id ORDER BY received_at, request_id)
)
SELECT request_id,
       CASE WHEN request_id NOT IN (SELECT request_id FROM valid_patches) THEN 'invalid'
            WHEN base_id IS NULL THEN 'no_base' ELSE 'applied' END AS status,
       applied.* EXCLUDE (request_id)
FROM api_requests LEFT JOIN applied USING (request_id)
WHERE route = 'patch'
