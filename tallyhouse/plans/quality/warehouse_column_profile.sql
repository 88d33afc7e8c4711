WITH numbers(table_name, column_name, value_text, as_double) AS (
    SELECT 'visits', unnest(['id', 'product_id', 'line_size', 'employer_id', 'shop_id']),
           unnest([id::TEXT, product_id::TEXT, line_size::TEXT, employer_id::TEXT, shop_id::TEXT]),
           unnest([id, product_id, line_size, employer_id, shop_id]::DOUBLE[])
    FROM visits
    UNION ALL
    SELECT 'product', unnest(['id', 'shop_id', 'stock_count', 'price_sale_out', 'base_size']),
           unnest([id::TEXT, shop_id::TEXT, stock_count::TEXT, price_sale_out::TEXT, base_size::TEXT]),
           unnest([id, shop_id, stock_count, price_sale_out, base_size]::DOUBLE[])
    FROM product
    UNION ALL
    SELECT 'product_deliv', unnest(['product_id', 'vendor_id', 'shop_id', 'price_sale_in', 'deliv_count']),
           unnest([product_id::TEXT, vendor_id::TEXT, shop_id::TEXT, price_sale_in::TEXT, deliv_count::TEXT]),
           unnest([product_id, vendor_id, shop_id, price_sale_in, deliv_count]::DOUBLE[])
    FROM product_deliv
), profiled AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('visits', 'product', 'product_deliv') AND data_type IN ('BIGINT', 'DOUBLE', 'FLOAT')
)
SELECT p.*, count(n.table_name) AS row_count, count(n.table_name) - count(as_double) AS null_count,
       count(DISTINCT value_text) AS distinct_count, min(as_double) AS min_value, max(as_double) AS max_value
FROM profiled p LEFT JOIN numbers n ON n.table_name = p.table_name AND n.column_name = p.column_name
GROUP BY ALL
