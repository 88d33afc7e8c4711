-- uses: latest_dump_lines
WITH dumped AS (
    SELECT target_table, line_key, CASE target_table
        WHEN 'product' THEN
            to_json((f[2], f[3]::BIGINT, f[4]::DATE, f[5]::BIGINT, f[6]::DOUBLE, f[7]::FLOAT))
        WHEN 'product_deliv' THEN to_json((f[5]::DOUBLE, f[6]::BIGINT))
        WHEN 'visits' THEN to_json((f[2]::BIGINT, f[3]::DATE, f[4]::DOUBLE, f[5]::BIGINT, f[6]::BIGINT))
    END AS sent
    FROM latest_dump_lines
), stored(target_table, line_key, held) AS (
    SELECT 'product', [id::VARCHAR],
           to_json((product_name, shop_id, revizion_date, stock_count, price_sale_out, base_size))
    FROM product
    UNION ALL
    SELECT 'product_deliv',
           [product_id::VARCHAR, vendor_id::VARCHAR, shop_id::VARCHAR, delivery_day::VARCHAR],
           to_json((price_sale_in, deliv_count))
    FROM product_deliv
    UNION ALL
    SELECT 'visits', [id::VARCHAR], to_json((product_id, visit_date, line_size, employer_id, shop_id))
    FROM visits
)
SELECT target_table,
       count(sent) FILTER (held IS NULL) AS only_in_dump,
       count(held) FILTER (sent IS NULL) AS only_in_warehouse,
       count(*) FILTER (sent != held) AS changed_rows, count(*) FILTER (sent = held) AS equal_rows
FROM unnest(['product', 'product_deliv', 'visits']) t(target_table)
LEFT JOIN (FROM stored FULL JOIN dumped USING (target_table, line_key)) USING (target_table)
GROUP BY target_table
