WITH banded AS (
    SELECT id AS shop_id, size_name, count_employers, base_cost
    FROM shops LEFT JOIN market_bands ON min_square::DOUBLE <= square
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY min_square DESC, size_name) = 1
)
SELECT b.*, count(e.id) AS staff, coalesce(sum(salary), 0) AS payroll,
       count(e.id) - count_employers AS staff_gap
FROM banded b LEFT JOIN employers e USING (shop_id)
GROUP BY 1, 2, 3, 4
