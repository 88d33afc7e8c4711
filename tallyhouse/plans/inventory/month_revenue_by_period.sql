-- uses: count_periods
WITH supplied AS (
    SELECT d.*, c.product_name
    FROM product_deliv d JOIN count_periods c ON c.id = d.product_id AND c.shop_id = d.shop_id
), periods AS (
    SELECT c.*, p.price_sale_out,
           if(p.price_sale_out IS NULL, NULL, c.stock_count - c.next_revizion_count + (
               SELECT coalesce(sum(deliv_count), 0) FROM supplied s
               WHERE s.shop_id = c.shop_id AND s.product_name = c.product_name
                 AND s.delivery_day > c.revizion_date AND s.delivery_day <= c.next_revizion_date
           )) AS units
    FROM count_periods c JOIN product p USING (id)
)
SELECT shop_id, product_name, date_trunc('month', revizion_date)::DATE AS revizion_month,
       count(units) AS closed_periods, count(*) - count(units) AS open_periods,
       sum(units)::BIGINT AS units_sold, sum(units * price_sale_out) AS revenue
FROM periods
GROUP BY ALL
