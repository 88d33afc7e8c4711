-- uses: visit_fates, request_records
WITH accepted AS (
    SELECT request_id, count(record_no) AS records FROM request_records GROUP BY ALL
), deleted AS (
    SELECT deleted_by AS request_id, count(*) AS removed FROM visit_fates GROUP BY ALL
)
SELECT request_id, route, if(records IS NULL, 'rejected', 'applied') AS status,
       coalesce(records, 0) AS rows_in,
       coalesce(if(route = 'insert', records, removed), 0) AS rows_changed
FROM api_requests LEFT JOIN accepted USING (request_id) LEFT JOIN deleted USING (request_id)
WHERE route IN ('insert', 'delete')
