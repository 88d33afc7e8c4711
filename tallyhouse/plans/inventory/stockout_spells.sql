-- uses: counted_stock
WITH kept AS (
    FROM counted_stock WHERE next_date IS DISTINCT FROM revizion_date
), empty_days AS (
    SELECT e.shop_id, e.product_name, e.revizion_date, (
        SELECT min(k.revizion_date) FROM kept k
        WHERE k.shop_id = e.shop_id AND k.product_name = e.product_name
          AND k.revizion_date > e.revizion_date AND k.stock_count > 0
    ) AS restocked_on
    FROM kept e WHERE e.stock_count <= 0
)
SELECT shop_id, product_name, min(revizion_date) AS first_date, max(revizion_date) AS last_date,
       count(*) AS empty_counts, restocked_on, (restocked_on - min(revizion_date))::INT AS days_out
FROM empty_days
GROUP BY shop_id, product_name, restocked_on
