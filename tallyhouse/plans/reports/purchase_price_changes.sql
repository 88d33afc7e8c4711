SELECT vendor_id, d.shop_id, product_name, delivery_day,
       lag(delivery_day) OVER by_day AS previous_day, lag(max(price_sale_in)) OVER by_day AS old_price,
       max(price_sale_in) AS new_price, new_price / old_price AS price_ratio
FROM product_deliv d JOIN product p ON p.id = d.product_id
WHERE price_sale_in > 0 AND product_name IS NOT NULL
GROUP BY 1, 2, 3, 4
WINDOW by_day AS (PARTITION BY vendor_id, d.shop_id, product_name ORDER BY delivery_day)
QUALIFY new_price != old_price
