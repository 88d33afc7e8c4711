-- uses: counted_stock
WITH flows AS (
    SELECT f.*, c.product_name
    FROM (
        SELECT product_id, shop_id, delivery_day AS flow_day, deliv_count FROM product_deliv
        UNION ALL BY NAME
        SELECT product_id, shop_id, visit_date AS flow_day, id AS visit_id, line_size FROM visits
    ) f
    JOIN counted_stock c ON c.id = f.product_id AND c.shop_id = f.shop_id
), periods AS (
    SELECT c.id AS opening_id, c.next_id AS closing_id,
           coalesce(sum(deliv_count), 0)::BIGINT AS units_delivered,
           (any_value(stock_count - next_count) + coalesce(sum(deliv_count), 0))::BIGINT AS units_gone,
           count(visit_id) AS visit_count, coalesce(sum(line_size), 0) AS line_total
    FROM counted_stock c
    LEFT JOIN flows f ON f.shop_id = c.shop_id AND f.product_name = c.product_name
                     AND f.flow_day > c.revizion_date AND f.flow_day <= c.next_date
    WHERE c.next_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, units_gone > 0 AND visit_count = 0 AS unrecorded FROM periods
