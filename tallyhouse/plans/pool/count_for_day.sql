SELECT pool_date, count(id) AS candidates, count(DISTINCT employers_id) AS employees
FROM (SELECT * FROM day_gen_visits UNION ALL BY NAME SELECT DATE '2024-07-01' AS pool_date)
GROUP BY pool_date
