WITH ranges AS (
    SELECT shop_id, product_name, count(*) OVER (PARTITION BY shop_id) AS size
    FROM product WHERE shop_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY shop_id, product_name QUALIFY size >= 3
)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, count(*) AS shared_names,
       count(*) / (a.size + b.size - count(*)) AS shared_ratio
FROM ranges a JOIN ranges b ON a.product_name = b.product_name AND a.shop_id < b.shop_id
GROUP BY shop_a, shop_b, a.size, b.size
HAVING shared_ratio >= 0.25
