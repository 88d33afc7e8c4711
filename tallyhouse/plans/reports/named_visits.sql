SELECT v.*, product_name, date_trunc('month', visit_date)::DATE AS visit_month,
       round(line_size * 100)::BIGINT AS cents
FROM visits v JOIN product p ON p.id = v.product_id
WHERE product_name IS NOT NULL
