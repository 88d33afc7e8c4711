-- uses: dm_revizion, merge_dump_deliveries
WITH rebuilt AS (
    SELECT p.shop_id, p.product_name, p.revizion_date,
           sum(p.stock_count)::BIGINT AS total_count,
           try_cast(round_even(sum(p.price_sale_out * p.stock_count), 0) AS BIGINT) AS total_value,
           try_cast(round_even(max(d.price_sale_in), 0) AS BIGINT) AS nearest_price
    FROM product p
    JOIN merge_dump_deliveries d ON d.product_id = p.id AND d.shop_id = p.shop_id
    WHERE d.delivery_day <= p.revizion_date
    GROUP BY ALL
)
SELECT n.*, if(o.shop_id IS NULL, 'added', 'changed') AS outcome
FROM (FROM rebuilt EXCEPT FROM dm_revizion) n
LEFT JOIN dm_revizion o ON o.shop_id = n.shop_id AND o.revizion_date = n.revizion_date
                       AND o.product_name IS NOT DISTINCT FROM n.product_name
