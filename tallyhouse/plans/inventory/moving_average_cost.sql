-- uses: counted_stock
WITH RECURSIVE bought AS (
    SELECT d.*, c.product_name
    FROM product_deliv d JOIN counted_stock c ON c.id = d.product_id AND c.shop_id = d.shop_id
    WHERE deliv_count > 0 AND price_sale_in IS NOT NULL
), intake AS MATERIALIZED (
    SELECT c.id, c.next_id, c.place, c.stock_count,
           coalesce(sum(deliv_count), 0)::BIGINT AS units, sum(deliv_count * price_sale_in) AS spend
    FROM counted_stock c
    LEFT JOIN counted_stock earlier ON earlier.next_id = c.id
    LEFT JOIN bought b ON b.shop_id = c.shop_id AND b.product_name = c.product_name
         AND b.delivery_day <= c.revizion_date
         AND b.delivery_day > coalesce(earlier.revizion_date, DATE '-infinity')
    GROUP BY 1, 2, 3, 4
), walk AS (
    SELECT id, next_id, stock_count, units, spend / nullif(units, 0) AS unit_cost
    FROM intake WHERE place = 1
    UNION ALL
    SELECT i.id, i.next_id, i.stock_count, i.units,
           CASE WHEN i.units = 0 THEN w.unit_cost
                WHEN w.unit_cost IS NULL OR w.stock_count <= 0 THEN i.spend / i.units
                ELSE (w.stock_count * w.unit_cost + i.spend) / (w.stock_count + i.units) END
    FROM walk w JOIN intake i ON i.id = w.next_id
)
SELECT id, units AS intake_units, unit_cost FROM walk
