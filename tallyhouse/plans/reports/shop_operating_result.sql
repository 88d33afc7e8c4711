-- uses: month_gross_margin, shop_size_bands
SELECT shop_id, revizion_month, margin, payroll, base_cost,
       margin - payroll - base_cost AS operating_result
FROM month_gross_margin JOIN shop_size_bands USING (shop_id)
