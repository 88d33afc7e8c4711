WITH links(child_table, child_column, id, is_known) AS (
    SELECT 'employers', 'shop_id', shop_id, shop_id IN (SELECT id FROM shops) FROM employers
    UNION ALL
    SELECT 'product', 'shop_id', shop_id, shop_id IN (SELECT id FROM shops) FROM product
    UNION ALL
    SELECT 'product_deliv', 'product_id', product_id, product_id IN (SELECT id FROM product)
    FROM product_deliv
    UNION ALL
    SELECT 'product_deliv', 'vendor_id', vendor_id, vendor_id IN (SELECT id FROM deliv_vendors)
    FROM product_deliv
    UNION ALL
    SELECT 'product_deliv', 'shop_id', shop_id, shop_id IN (SELECT id FROM shops) FROM product_deliv
    UNION ALL
    SELECT 'visits', 'product_id', product_id, product_id IN (SELECT id FROM product) FROM visits
    UNION ALL
    SELECT 'visits', 'employer_id', employer_id, employer_id IN (SELECT id FROM employers) FROM visits
    UNION ALL
    SELECT 'visits', 'shop_id', shop_id, shop_id IN (SELECT id FROM shops) FROM visits
), audited(child_table, child_column) AS (
    VALUES ('employers', 'shop_id'), ('product', 'shop_id'), ('product_deliv', 'product_id'),
           ('product_deliv', 'vendor_id'), ('product_deliv', 'shop_id'), ('visits', 'product_id'),
           ('visits', 'employer_id'), ('visits', 'shop_id')
), ids AS (
    SELECT child_table, child_column, id, id IS NOT NULL AND NOT is_known AS is_orphan, count(*) AS uses
    FROM links GROUP BY ALL
)
SELECT child_table, child_column, coalesce(sum(uses), 0)::BIGINT AS total_rows,
       coalesce(sum(uses) FILTER (id IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(uses) FILTER (is_orphan), 0)::BIGINT AS orphan_rows,
       count(*) FILTER (is_orphan) AS orphan_values,
       first(id ORDER BY uses DESC, id) FILTER (is_orphan) AS worst_value
FROM audited LEFT JOIN ids USING (child_table, child_column)
GROUP BY child_table, child_column
