-- uses: named_visits
WITH ranked AS (
    SELECT product_name, sum(cents)::BIGINT AS total_cents, row_number() OVER best_first AS place,
           (sum(sum(cents)) OVER best_first)::BIGINT AS running_cents
    FROM named_visits WHERE line_size > 0 GROUP BY product_name
    WINDOW best_first AS (ORDER BY sum(cents) DESC, product_name)
)
SELECT *, CASE WHEN running_cents - total_cents < 0.80 * sum(total_cents) OVER () THEN 'A'
               WHEN running_cents - total_cents < 0.95 * sum(total_cents) OVER () THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
