WITH used AS (
    SELECT * FROM product
    WHERE shop_id IS NOT NULL AND product_name IS NOT NULL
      AND revizion_date IS NOT NULL AND stock_count IS NOT NULL
), booked AS (
    SELECT d.*, u.product_name FROM product_deliv d JOIN used u ON u.id = d.product_id AND u.shop_id = d.shop_id
), spans AS (
    SELECT shop_id, product_name, min(revizion_date) AS first_day, max(revizion_date) AS last_day,
           first(stock_count ORDER BY revizion_date, id) AS first_count,
           last(stock_count ORDER BY revizion_date, id) AS last_count
    FROM used GROUP BY ALL
), flows AS (
    SELECT shop_id, product_name, last_day - first_day AS days,
           (SELECT max(revizion_date) FROM used) - last_day AS idle_days,
           first_count + coalesce(sum(deliv_count) FILTER (delivery_day > first_day AND delivery_day <= last_day), 0)
               - last_count AS sold,
           last_count + coalesce(sum(deliv_count) FILTER (delivery_day > last_day), 0) AS held
    FROM spans LEFT JOIN booked USING (shop_id, product_name)
    GROUP BY shop_id, product_name, first_day, last_day, first_count, last_count
), needs AS (
    SELECT *, 28 * sold - greatest(held * days - sold * idle_days, 0) AS lack FROM flows WHERE days > 0 AND sold > 0
), offers AS (
    SELECT shop_id, product_name, vendor_id, price_sale_in AS unit_price FROM booked WHERE price_sale_in > 0
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, product_name, vendor_id ORDER BY delivery_day DESC, price_sale_in) = 1
)
SELECT shop_id, product_name, CAST((lack + days - 1) // days AS BIGINT) AS order_units, vendor_id, unit_price
FROM needs LEFT JOIN offers USING (shop_id, product_name)
WHERE lack > 0
QUALIFY row_number() OVER (PARTITION BY shop_id, product_name ORDER BY unit_price, vendor_id) = 1
