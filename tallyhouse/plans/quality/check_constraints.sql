WITH findings(table_name, rules) AS (
    SELECT 'shops', [
        ('null_required', 'id', count(*) - count(id)),
        ('too_long', 'market_name', count(*) FILTER (length(market_name) > 50)),
        ('too_long', 'city', count(*) FILTER (length(city) > 50)),
        ('repeated_key', 'id', count(*) - count(DISTINCT [id]))
    ] FROM shops
    UNION ALL
    SELECT 'employers', [
        ('null_required', 'id', count(*) - count(id)),
        ('null_required', 'full_name', count(*) - count(full_name)),
        ('too_long', 'full_name', count(*) FILTER (length(full_name) > 100)),
        ('too_long', 'departament', count(*) FILTER (length(departament) > 50)),
        ('repeated_key', 'id', count(*) - count(DISTINCT [id]))
    ] FROM employers
    UNION ALL
    SELECT 'deliv_vendors', [
        ('null_required', 'id', count(*) - count(id)),
        ('too_long', 'vendor_name', count(*) FILTER (length(vendor_name) > 100)),
        ('too_long', 'country', count(*) FILTER (length(country) > 50)),
        ('repeated_key', 'id', count(*) - count(DISTINCT [id]))
    ] FROM deliv_vendors
    UNION ALL
    SELECT 'product', [
        ('null_required', 'id', count(*) - count(id)),
        ('too_long', 'product_name', count(*) FILTER (length(product_name) > 50)),
        ('repeated_key', 'id', count(*) - count(DISTINCT [id]))
    ] FROM product
    UNION ALL
    SELECT 'product_deliv', [
        ('null_required', 'product_id', count(*) - count(product_id)),
        ('null_required', 'vendor_id', count(*) - count(vendor_id)),
        ('null_required', 'shop_id', count(*) - count(shop_id)),
        ('null_required', 'delivery_day', count(*) - count(delivery_day)),
        ('repeated_key', 'product_id,vendor_id,shop_id,delivery_day',
         count(*) - count(DISTINCT (product_id, vendor_id, shop_id, delivery_day)))
    ] FROM product_deliv
    UNION ALL
    SELECT 'visits', [
        ('null_required', 'id', count(*) - count(id)),
        ('repeated_key', 'id', count(*) - count(DISTINCT [id]))
    ] FROM visits
)
SELECT table_name, r[1] AS rule, r[2] AS column_name, r[3] AS violations
FROM (SELECT table_name, unnest(rules) AS r FROM findings)
