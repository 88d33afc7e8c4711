-- uses: replay_visit_requests
SELECT product_id, visit_date, line_size, employer_id, shop_id, count(*) AS copies
FROM replay_visit_requests
GROUP BY ALL
