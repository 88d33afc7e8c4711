WITH months AS (
    SELECT shop_id, date_trunc('month', visit_date)::DATE AS visit_month,
           count(*) AS visit_count, coalesce(sum(line_size), 0) AS line_total
    FROM visits WHERE visit_date IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       m.line_total / (SELECT nullif(count(*), 0) FROM employers e WHERE e.shop_id = m.shop_id)
           AS total_per_employee,
       if(square > 0, m.line_total / square, NULL) AS total_per_square,
       coalesce(a.visit_count, 0) AS prior_month_visits, coalesce(b.visit_count, 0) AS prior_year_visits
FROM months m
JOIN shops s ON s.id = m.shop_id
LEFT JOIN months a ON a.shop_id = m.shop_id AND a.visit_month = m.visit_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.shop_id = m.shop_id AND b.visit_month = m.visit_month - INTERVAL 12 MONTH
