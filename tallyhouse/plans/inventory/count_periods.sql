SELECT id, shop_id, product_name, revizion_date, stock_count,
       coalesce(lead(revizion_date) OVER series, DATE '2099-01-01') AS next_revizion_date,
       lead(stock_count) OVER series AS next_revizion_count,
       (lead(revizion_date) OVER series - revizion_date)::INT AS period_days
FROM product
WHERE shop_id IS NOT NULL AND product_name IS NOT NULL AND revizion_date IS NOT NULL
WINDOW series AS (PARTITION BY shop_id, product_name ORDER BY revizion_date, id)
