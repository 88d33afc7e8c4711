WITH chained AS (
    SELECT *, lead({'day': revizion_date, 'units': stock_count}) OVER series AS closing
    FROM product
    WINDOW series AS (PARTITION BY shop_id, product_name ORDER BY revizion_date NULLS LAST, id)
), totals AS (
    SELECT p.shop_id, p.product_name, date_trunc('month', p.revizion_date)::DATE AS revizion_month,
           sum(if(closing.units IS NULL, -1,
                  (stock_count + coalesce(deliv_count, 0) - closing.units) * price_sale_out)) AS total
    FROM chained p
    LEFT JOIN product_deliv d ON d.product_id = p.id AND d.shop_id = p.shop_id
         AND d.delivery_day BETWEEN p.revizion_date AND coalesce(closing.day, DATE '2099-01-01')
    GROUP BY ALL
)
SELECT shop_id, product_name, revizion_month, if(total < 0, -1, total)::FLOAT AS month_profit,
       if(total < 0, 'No information about next revision', 'Ok') AS info
FROM totals
