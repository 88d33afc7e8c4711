SELECT p.shop_id, p.product_name, p.revizion_date,
       sum(p.stock_count)::BIGINT AS total_count,
       try_cast(round_even(sum(p.price_sale_out * p.stock_count), 0) AS BIGINT) AS total_value,
       try_cast(round_even(max(d.price_sale_in), 0) AS BIGINT) AS nearest_price
FROM product p
JOIN product_deliv d ON d.product_id = p.id AND d.shop_id = p.shop_id
WHERE d.delivery_day <= p.revizion_date
GROUP BY ALL
