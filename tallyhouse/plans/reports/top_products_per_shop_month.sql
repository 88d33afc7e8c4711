-- uses: named_visits
SELECT shop_id, visit_month,
       (row_number() OVER (shop_month ORDER BY count(*) DESC, product_name))::INT AS place,
       product_name, count(*) AS visit_count, count(*) / sum(count(*)) OVER shop_month AS visit_share
FROM named_visits
WHERE shop_id IS NOT NULL AND visit_month IS NOT NULL
GROUP BY shop_id, visit_month, product_name
WINDOW shop_month AS (PARTITION BY shop_id, visit_month)
QUALIFY place <= 3
