-- uses: load_visit_increments
SELECT product_id, visit_date, line_size, employer_id, shop_id, count(*) AS copies
FROM (FROM visits UNION ALL BY NAME FROM load_visit_increments)
GROUP BY ALL
