SELECT ['month', 'shop', 'city', 'chain'][1 + bit_count(grouping(city, shop_id, visit_month))] AS grain,
       city, shop_id, visit_month, count(*) AS visit_count, coalesce(sum(line_size), 0) AS line_total,
       count(DISTINCT employer_id) AS employees, count(DISTINCT product_id) AS products
FROM (SELECT *, date_trunc('month', visit_date)::DATE AS visit_month FROM visits) v
LEFT JOIN shops s ON s.id = v.shop_id
GROUP BY ROLLUP (city, shop_id, visit_month)
HAVING count(*) > 0
