WITH judged AS (
    SELECT employers_id, coalesce(pool_date = max(pool_date) OVER (), false) AS stays
    FROM day_gen_visits
)
SELECT employers_id, count(*) FILTER (NOT stays) AS rows_expired, count(*) FILTER (stays) AS rows_kept,
       NOT bool_or(stays) AS exhausted
FROM judged
GROUP BY employers_id
