SELECT shop_id, visit_date, count(*) AS visit_count, sum(line_size) AS line_total,
       min(line_size) AS min_line, max(line_size) AS max_line
FROM visits
GROUP BY ALL
