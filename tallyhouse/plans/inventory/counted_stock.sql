-- The counts that have a place in a series and a quantity, each with the next of its series.
SELECT *, row_number() OVER series AS place, lead(id) OVER series AS next_id,
       lead(revizion_date) OVER series AS next_date, lead(stock_count) OVER series AS next_count
FROM product
WHERE shop_id IS NOT NULL AND product_name IS NOT NULL AND revizion_date IS NOT NULL
  AND stock_count IS NOT NULL
WINDOW series AS (PARTITION BY shop_id, product_name ORDER BY revizion_date, id)
