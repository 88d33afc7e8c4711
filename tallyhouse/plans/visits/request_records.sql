-- The records of every accepted insert or delete request; an empty array gives one row of nulls.
WITH arrays AS MATERIALIZED (
    SELECT request_id, received_at, route, try_cast(replace(visits_data, '''', '"') AS JSON) AS body
    FROM api_requests WHERE route IN ('insert', 'delete') AND json_type(body) = 'ARRAY'
), texts AS (
    SELECT request_id, record_no, json_type(item) AS kind,
           item ->> 'product_id' AS p, item ->> 'visit_date' AS d, item ->> 'line_size' AS l,
           item ->> 'employer_id' AS e, item ->> 'shop_id' AS s
    FROM arrays, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS t(item, record_no)
), typed AS (
    SELECT *,
           if(p SIMILAR TO '-?\d+', try_cast(p AS BIGINT), NULL) AS product_id,
           if(d SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(d AS DATE), NULL) AS visit_date,
           if(l SIMILAR TO '-?[\d.]+([eE][+-]?\d+)?', try_cast(l AS DOUBLE), NULL) AS line_size,
           if(e SIMILAR TO '-?\d+', try_cast(e AS BIGINT), NULL) AS employer_id,
           if(s SIMILAR TO '-?\d+', try_cast(s AS BIGINT), NULL) AS shop_id
    FROM texts
), flawed AS (
    FROM typed
    WHERE kind IS DISTINCT FROM 'OBJECT'
       OR (p IS NULL, d IS NULL, l IS NULL, e IS NULL, s IS NULL) != (
           product_id IS NULL, visit_date IS NULL, line_size IS NULL, employer_id IS NULL, shop_id IS NULL)
)
SELECT request_id, received_at, route, record_no::INT AS record_no,
       product_id, visit_date, line_size, employer_id, shop_id
FROM arrays ANTI JOIN flawed USING (request_id) LEFT JOIN typed USING (request_id)
