-- uses: latest_dump_lines
WITH dumped AS (
    SELECT f[1]::BIGINT AS product_id, f[2]::BIGINT AS vendor_id, f[3]::BIGINT AS shop_id,
           f[4]::DATE AS delivery_day, {'price': f[5]::DOUBLE, 'units': f[6]::BIGINT} AS sent
    FROM latest_dump_lines WHERE target_table = 'product_deliv'
), stored AS (
    SELECT *, {'price': price_sale_in, 'units': deliv_count} AS held FROM product_deliv
)
SELECT product_id, vendor_id, shop_id, delivery_day,
       (coalesce(sent, held)).price AS price_sale_in, (coalesce(sent, held)).units AS deliv_count,
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN coalesce(sent, held) IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN dumped USING (product_id, vendor_id, shop_id, delivery_day)
