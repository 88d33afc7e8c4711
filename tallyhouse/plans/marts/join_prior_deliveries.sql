SELECT id, p.shop_id, d.* EXCLUDE (product_id, shop_id), p.* EXCLUDE (id, shop_id)
FROM product p
JOIN product_deliv d ON d.product_id = p.id AND d.shop_id = p.shop_id
WHERE d.delivery_day <= p.revizion_date
