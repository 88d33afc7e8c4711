WITH priced AS (
    SELECT *, lead(revizion_date) OVER series AS next_date, lead(stock_count) OVER series AS next_count
    FROM product
    WHERE shop_id IS NOT NULL AND product_name IS NOT NULL AND revizion_date IS NOT NULL
      AND stock_count IS NOT NULL AND price_sale_out IS NOT NULL
    WINDOW series AS (PARTITION BY shop_id, product_name ORDER BY revizion_date, id)
), bought AS (
    SELECT d.*, c.product_name
    FROM product_deliv d JOIN priced c ON c.id = d.product_id AND c.shop_id = d.shop_id
    WHERE deliv_count > 0 AND price_sale_in IS NOT NULL
), periods AS (
    SELECT c.id, c.shop_id, c.revizion_date, c.price_sale_out,
           any_value(stock_count - next_count)
               + sum(if(delivery_day > revizion_date, deliv_count, 0)) AS units,
           sum(deliv_count * price_sale_in) / sum(deliv_count) AS unit_cost
    FROM priced c JOIN bought b USING (shop_id, product_name)
    WHERE b.delivery_day <= c.next_date
    GROUP BY 1, 2, 3, 4
)
SELECT shop_id, date_trunc('month', revizion_date)::DATE AS revizion_month, count(*) AS periods,
       sum((units * price_sale_out)::VARCHAR::DECIMAL(38, 12))::DOUBLE AS revenue,
       sum((units * unit_cost)::VARCHAR::DECIMAL(38, 12))::DOUBLE AS purchase_cost,
       revenue - purchase_cost AS margin
FROM periods
GROUP BY 1, 2
