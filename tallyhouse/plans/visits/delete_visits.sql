-- uses: request_records
FROM visits
ANTI JOIN (FROM request_records WHERE route = 'delete')
    USING (product_id, visit_date, line_size, employer_id, shop_id)
