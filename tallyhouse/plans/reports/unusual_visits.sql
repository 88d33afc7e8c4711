-- uses: named_visits
WITH quartiles AS (
    SELECT product_name, list(cents ORDER BY cents)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
           list(cents ORDER BY cents)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM named_visits WHERE cents IS NOT NULL GROUP BY product_name HAVING count(*) >= 20
)
SELECT id, product_name, cents, lower_quartile, upper_quartile,
       if(cents < lower_quartile, 'low', 'high') AS side
FROM named_visits JOIN quartiles USING (product_name)
WHERE greatest(lower_quartile - cents, cents - upper_quartile) > 3 * (upper_quartile - lower_quartile)
