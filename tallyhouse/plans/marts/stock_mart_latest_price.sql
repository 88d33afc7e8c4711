WITH totals AS (
    SELECT shop_id, product_name, revizion_date,
           sum(stock_count)::BIGINT AS total_count, sum(price_sale_out * stock_count) AS total_value
    FROM product
    WHERE shop_id IS NOT NULL AND revizion_date IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT p.shop_id, p.product_name, p.revizion_date, d.price_sale_in, d.delivery_day
    FROM product p
    JOIN product_deliv d ON d.product_id = p.id AND d.shop_id = p.shop_id
    WHERE d.delivery_day <= p.revizion_date AND d.price_sale_in IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.shop_id, p.product_name, p.revizion_date
                               ORDER BY d.delivery_day DESC, d.vendor_id DESC, p.id DESC) = 1
)
SELECT t.*, l.price_sale_in AS latest_price, l.delivery_day AS latest_delivery_day
FROM totals t
LEFT JOIN latest l ON l.shop_id = t.shop_id AND l.revizion_date = t.revizion_date
                  AND l.product_name IS NOT DISTINCT FROM t.product_name
