WITH days AS (
    SELECT shop_id,
           unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS visit_date
    FROM visits WHERE shop_id IS NOT NULL GROUP BY shop_id
), totals AS (
    SELECT shop_id, visit_date, count(id) AS visit_count, coalesce(sum(line_size), 0) AS line_total
    FROM days LEFT JOIN visits USING (shop_id, visit_date) GROUP BY ALL
)
SELECT *, (sum(visit_count) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS visits_7d,
       (sum(visit_count) OVER (by_day ROWS 27 PRECEDING))::BIGINT AS visits_28d,
       (sum(visit_count) OVER by_day)::BIGINT AS visits_to_date
FROM totals
WINDOW by_day AS (PARTITION BY shop_id ORDER BY visit_date)
