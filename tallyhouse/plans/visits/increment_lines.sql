-- Every data line of every CSV increment, typed, and whether it is sound.
WITH texts AS (
    SELECT file_id, written_at, record_no::INT AS record_no,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '') FOR field IN string_split(line, ',')] AS f
    FROM visit_increments,
         unnest(regexp_split_to_array(regexp_replace(csv_text, '\r?\n$', ''), '\r?\n')[2:])
             WITH ORDINALITY AS t(line, record_no)
), typed AS (
    SELECT *,
           if(f[1] SIMILAR TO '-?\d+', try_cast(f[1] AS BIGINT), NULL) AS product_id,
           if(f[2] SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(f[2] AS DATE), NULL) AS visit_date,
           if(f[3] SIMILAR TO '-?[\d.]+([eE][+-]?\d+)?', try_cast(f[3] AS DOUBLE), NULL) AS line_size,
           if(f[4] SIMILAR TO '-?\d+', try_cast(f[4] AS BIGINT), NULL) AS employer_id,
           if(f[5] SIMILAR TO '-?\d+', try_cast(f[5] AS BIGINT), NULL) AS shop_id
    FROM texts
)
SELECT * EXCLUDE (f), [field IS NULL FOR field IN f] = [
    product_id IS NULL, visit_date IS NULL, line_size IS NULL, employer_id IS NULL, shop_id IS NULL
] AS is_sound
FROM typed
