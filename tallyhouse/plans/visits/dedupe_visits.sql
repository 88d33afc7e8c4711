SELECT min(id) AS id, product_id, visit_date, line_size, employer_id, shop_id, count(*) AS copies
FROM visits
GROUP BY ALL
