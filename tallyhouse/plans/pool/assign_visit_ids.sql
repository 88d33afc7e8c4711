SELECT id AS pool_id,
       (SELECT coalesce(max(id), 0) + 1 FROM visits)
           + row_number() OVER (ORDER BY pool_date NULLS LAST, employers_id NULLS LAST, id) AS new_id
FROM day_gen_visits
