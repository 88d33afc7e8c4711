-- uses: lookup_requests, dm_revizion
-- Each lookup with every mart row that it finds, or once with nulls if it finds none.
WITH names AS (
    SELECT DISTINCT *, unnest(string_split(replace(asked, ' ', ''), ',')) AS product_name
    FROM lookup_requests
), found AS (
    SELECT request_id, m.* FROM names JOIN dm_revizion m USING (product_name)
    WHERE start_day <= revizion_date AND revizion_date < end_day
)
SELECT request_id, coalesce(problem, if(shop_id IS NULL, 'no_data', 'ok')) AS status,
       found.* EXCLUDE (request_id)
FROM lookup_requests LEFT JOIN found USING (request_id)
