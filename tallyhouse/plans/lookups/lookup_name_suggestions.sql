-- uses: lookup_requests
WITH stored AS (
    SELECT product_name, count(*) AS count_rows, lower(translate(product_name, '.!?''" ', '')) AS b
    FROM product WHERE product_name IS NOT NULL GROUP BY product_name
), unknown AS (
    SELECT asked_name, count(DISTINCT request_id) AS requests, lower(asked_name) AS a
    FROM (SELECT request_id, unnest(string_split(replace(asked, ' ', ''), ',')) AS asked_name
          FROM lookup_requests)
    WHERE asked_name != '' AND asked_name NOT IN (SELECT product_name FROM stored)
    GROUP BY asked_name
), near AS (
    -- DuckDB's levenshtein counts bytes. Within one edit, the texts agree before and after a place.
    SELECT asked_name, product_name, count_rows, (a != b)::INT AS edits,
           greatest(length(a), length(b)) AS longer
    FROM unknown JOIN stored ON abs(length(a) - length(b)) <= 1
    WHERE a = b OR list_contains([left(a, i) = left(b, i)
        AND right(a, longer - i - 1) = right(b, longer - i - 1) FOR i IN range(longer)], true)
    QUALIFY row_number() OVER (PARTITION BY asked_name ORDER BY edits, count_rows DESC, product_name) = 1
)
SELECT asked_name, requests, product_name AS suggestion, edits
FROM unknown LEFT JOIN near USING (asked_name)
