-- uses: load_visit_increments, replay_visit_requests, apply_settings_patches, dm_revizion, dm_month_profit_by_name, request_records
WITH surviving_increments AS (
    FROM load_visit_increments
    ANTI JOIN (FROM request_records WHERE route = 'delete')
        USING (product_id, visit_date, line_size, employer_id, shop_id)
)
SELECT 'visits' AS table_name,
       (SELECT count(*) FROM surviving_increments) + count(*) AS row_count FROM replay_visit_requests
UNION ALL
SELECT 'day_gen_visits_config', (SELECT count(*) FROM day_gen_visits_config) + count(*)
FROM apply_settings_patches WHERE status = 'applied'
UNION ALL
SELECT 'dm_revizion', count(*) FROM dm_revizion
UNION ALL
SELECT 'dm_month_profit', count(*) FROM dm_month_profit_by_name
UNION ALL
SELECT 'lookup_replies', count(*) FROM api_requests WHERE route = 'lookup'
