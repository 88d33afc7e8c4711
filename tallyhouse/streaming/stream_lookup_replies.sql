-- uses: lookup_matches
SELECT request_id, status, count(shop_id) AS row_count, count(DISTINCT shop_id) AS shop_count,
       max(revizion_date) AS newest_date
FROM lookup_matches
GROUP BY ALL
