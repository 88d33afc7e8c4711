-- uses: request_records
SELECT request_id, record_no,
       (SELECT coalesce(max(id), 0) + 1 FROM visits)
           + row_number() OVER (ORDER BY received_at, request_id, record_no) AS id,
       product_id, visit_date, line_size, employer_id, shop_id
FROM request_records
WHERE route = 'insert' AND record_no IS NOT NULL
