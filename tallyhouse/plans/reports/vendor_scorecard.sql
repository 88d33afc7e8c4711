WITH supplies AS (
    SELECT d.*, product_name, date_trunc('quarter', delivery_day)::DATE AS quarter_start,
           min(price_sale_in) OVER (PARTITION BY product_name, quarter_start) AS best_price
    FROM product_deliv d JOIN product p ON p.id = d.product_id
    WHERE price_sale_in > 0 AND deliv_count > 0 AND product_name IS NOT NULL
)
SELECT vendor_id, quarter_start, vendor_name, country, count(*) AS deliveries,
       count(DISTINCT shop_id) AS shops_served, count(DISTINCT product_name) AS names_supplied,
       sum(deliv_count)::BIGINT AS units, sum(price_sale_in * deliv_count) AS spend,
       sum(price_sale_in * deliv_count) / sum(best_price * deliv_count) AS price_index
FROM supplies LEFT JOIN deliv_vendors v ON v.id = vendor_id
GROUP BY ALL
