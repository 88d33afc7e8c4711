-- uses: named_visits
SELECT visit_month, product_name,
       (sum(count(*)) OVER (PARTITION BY visit_month))::BIGINT AS month_visits, count(*) AS visit_estimate
FROM named_visits
WHERE visit_month IS NOT NULL
GROUP BY visit_month, product_name
QUALIFY visit_estimate * 100 >= month_visits
