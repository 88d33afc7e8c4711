-- uses: lookup_requests, dm_revizion
WITH names AS (
    SELECT DISTINCT *, trim(unnest(string_split(asked, ',')), ' ') AS product_name
    FROM lookup_requests
)
SELECT request_id, m.*
FROM names JOIN dm_revizion m USING (product_name)
WHERE product_name != '' AND start_day <= revizion_date AND revizion_date < end_day
