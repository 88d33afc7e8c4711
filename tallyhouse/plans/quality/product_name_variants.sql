WITH names AS (
    SELECT product_name,
           trim(regexp_replace(lower(nfc_normalize(product_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_name,
           count(*) AS count_rows
    FROM product GROUP BY product_name
)
SELECT *, count(*) OVER (PARTITION BY plain_name) AS spellings,
       first_value(product_name) OVER (PARTITION BY plain_name ORDER BY count_rows DESC, product_name)
           AS main_name
FROM names
WHERE plain_name != ''
