WITH periods AS (
    SELECT *, coalesce(lead(revizion_date) OVER series, DATE '2099-01-01') AS next_revizion_date,
           lead(stock_count) OVER series AS next_revizion_count,
           (lead(revizion_date) OVER series - revizion_date)::INT AS period_days
    FROM product
    WINDOW series AS (PARTITION BY shop_id, product_name ORDER BY revizion_date NULLS LAST, id)
)
SELECT p.*, d.* EXCLUDE (product_id, shop_id)
FROM periods p
JOIN product_deliv d ON d.product_id = p.id AND d.shop_id = p.shop_id
WHERE d.delivery_day BETWEEN p.revizion_date AND p.next_revizion_date
