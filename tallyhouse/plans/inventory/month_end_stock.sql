-- uses: counted_stock
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(revizion_date)), max(revizion_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM counted_stock
)
SELECT shop_id, product_name, month_end, revizion_date, stock_count,
       stock_count * price_sale_out AS stock_value, (month_end - revizion_date)::INT AS age_days
FROM counted_stock
JOIN months ON month_end >= revizion_date AND (next_date IS NULL OR month_end < next_date)
