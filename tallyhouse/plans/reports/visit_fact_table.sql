-- uses: shop_size_bands
SELECT v.id, date_trunc('month', visit_date)::DATE AS visit_month, visit_date, line_size, v.shop_id,
       city, size_name, departament, product_name, price_sale_out
FROM visits v
LEFT JOIN shops s ON s.id = v.shop_id
LEFT JOIN shop_size_bands b ON b.shop_id = v.shop_id
LEFT JOIN employers e ON e.id = v.employer_id
LEFT JOIN product p ON p.id = v.product_id
