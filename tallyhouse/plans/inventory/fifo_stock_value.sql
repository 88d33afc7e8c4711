-- uses: counted_stock
WITH lots AS (
    SELECT d.*, p.product_name
    FROM product_deliv d JOIN product p ON p.id = d.product_id AND p.shop_id = d.shop_id
    WHERE deliv_count > 0 AND price_sale_in IS NOT NULL
), offered AS (
    SELECT c.id, c.stock_count, l.delivery_day, l.price_sale_in, l.deliv_count,
           c.stock_count - (sum(l.deliv_count) OVER newest_first - l.deliv_count) AS still_needed
    FROM counted_stock c
    LEFT JOIN lots l ON l.shop_id = c.shop_id AND l.product_name = c.product_name
                    AND l.delivery_day <= c.revizion_date
    WHERE c.stock_count > 0
    WINDOW newest_first AS (
        PARTITION BY c.id ORDER BY l.delivery_day DESC, l.vendor_id DESC, l.product_id DESC
    )
), taken AS (
    SELECT *, if(still_needed > 0, least(still_needed, deliv_count), 0) AS units FROM offered
)
SELECT id, stock_count, sum(units)::BIGINT AS covered_units,
       coalesce(sum(units * price_sale_in), 0) AS fifo_value,
       min(delivery_day) FILTER (units > 0) AS oldest_lot_day
FROM taken
GROUP BY ALL
