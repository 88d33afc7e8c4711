-- uses: counted_stock
WITH supplied AS (
    SELECT d.*, c.product_name
    FROM product_deliv d JOIN counted_stock c ON c.id = d.product_id AND c.shop_id = d.shop_id
), rates AS (
    SELECT shop_id, product_name, newest.revizion_date, newest.stock_count,
           (oldest.stock_count - newest.stock_count + (
               SELECT coalesce(sum(deliv_count), 0) FROM supplied s
               WHERE s.shop_id = newest.shop_id AND s.product_name = newest.product_name
                 AND s.delivery_day > oldest.revizion_date AND s.delivery_day <= newest.revizion_date
           )) / (newest.revizion_date - oldest.revizion_date) AS daily_sales
    FROM counted_stock oldest JOIN counted_stock newest USING (shop_id, product_name)
    WHERE oldest.place = 1 AND newest.next_id IS NULL AND newest.revizion_date > oldest.revizion_date
)
SELECT *, if(daily_sales > 0, greatest(stock_count, 0) / daily_sales, NULL) AS cover_days FROM rates
