-- uses: counted_stock
SELECT c.shop_id, c.product_name, c.id, c.revizion_date, c.stock_count,
       c.stock_count - earlier.stock_count AS stock_change, c.place AS counts_seen
FROM counted_stock c LEFT JOIN counted_stock earlier ON earlier.next_id = c.id
WHERE c.next_id IS NULL
