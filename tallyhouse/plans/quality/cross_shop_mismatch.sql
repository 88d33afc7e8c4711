WITH bookings AS (
    SELECT b.*, p.shop_id != b.shop_id AS foreign_product, e.shop_id != b.shop_id AS foreign_employer
    FROM (
        SELECT true AS is_visit, shop_id, product_id, employer_id FROM visits
        UNION ALL BY NAME
        SELECT false AS is_visit, shop_id, product_id, deliv_count FROM product_deliv
    ) b
    LEFT JOIN product p ON p.id = b.product_id
    LEFT JOIN employers e ON e.id = b.employer_id
)
SELECT shop_id, count(*) FILTER (is_visit) AS visit_count,
       count(*) FILTER (is_visit AND foreign_product) AS foreign_product_visits,
       count(*) FILTER (foreign_employer) AS foreign_employer_visits,
       count(*) FILTER (NOT is_visit) AS deliveries,
       count(*) FILTER (NOT is_visit AND foreign_product) AS foreign_deliveries,
       coalesce(sum(deliv_count) FILTER (foreign_product), 0)::BIGINT AS foreign_units
FROM bookings
WHERE shop_id IS NOT NULL
GROUP BY shop_id
