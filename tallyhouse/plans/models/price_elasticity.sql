-- uses: counted_stock
WITH supplied AS (
    SELECT d.*, c.product_name
    FROM product_deliv d JOIN counted_stock c ON c.id = d.product_id AND c.shop_id = d.shop_id
), periods AS (
    SELECT product_name, price_sale_out AS price, next_date - revizion_date AS days,
           stock_count - next_count + (
               SELECT coalesce(sum(deliv_count), 0) FROM supplied s
               WHERE s.shop_id = c.shop_id AND s.product_name = c.product_name
                 AND s.delivery_day > c.revizion_date AND s.delivery_day <= c.next_date
           ) AS units
    FROM counted_stock c
)
SELECT product_name, count(*) AS periods, regr_slope(ln(units / days), ln(price)) AS elasticity,
       regr_intercept(ln(units / days), ln(price)) AS intercept
FROM periods
WHERE units > 0 AND days > 0 AND price > 0
GROUP BY product_name
HAVING count(*) >= 10 AND count(DISTINCT price) >= 3
