SELECT p.shop_id, p.product_name, date_trunc('month', p.revizion_date)::DATE AS revizion_month,
       (-1)::FLOAT AS month_profit, 'No information about next revision' AS info,
       count(*) AS scored_rows
FROM product p
LEFT JOIN product_deliv d ON d.product_id = p.id AND d.shop_id = p.shop_id
                         AND d.delivery_day BETWEEN p.revizion_date AND DATE '2099-01-01'
GROUP BY 1, 2, 3
