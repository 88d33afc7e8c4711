WITH months AS (
    SELECT employer_id, date_trunc('month', visit_date)::DATE AS visit_month, e.shop_id AS home_shop_id,
           count(*) AS visit_count, count(DISTINCT visit_date) AS active_days,
           coalesce(sum(line_size), 0) AS line_total, salary
    FROM visits v JOIN employers e ON e.id = v.employer_id
    WHERE visit_date IS NOT NULL AND e.shop_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (salary), if(salary > 0, line_total / salary, NULL) AS total_per_salary,
       (rank() OVER (PARTITION BY home_shop_id, visit_month ORDER BY visit_count DESC))::INT AS place
FROM months
