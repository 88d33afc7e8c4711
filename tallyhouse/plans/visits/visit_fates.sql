-- uses: request_records
-- Every stored or inserted visit, with the delete request that removes it, if any.
WITH entered AS (
    SELECT 'stored' AS origin, id AS origin_id, 0 AS record_no, NULL AS entered_at, * EXCLUDE (id)
    FROM visits
    UNION ALL
    SELECT 'inserted', request_id, record_no, received_at,
           product_id, visit_date, line_size, employer_id, shop_id
    FROM request_records WHERE route = 'insert' AND record_no IS NOT NULL
)
SELECT v.* EXCLUDE (entered_at), (
    SELECT first(d.request_id ORDER BY d.received_at, d.request_id) FROM request_records d
    WHERE d.route = 'delete' AND d.product_id = v.product_id AND d.visit_date = v.visit_date
      AND d.line_size = v.line_size AND d.employer_id = v.employer_id AND d.shop_id = v.shop_id
      AND (v.origin = 'stored' OR (d.received_at, d.request_id) > (v.entered_at, v.origin_id))
) AS deleted_by
FROM entered v
