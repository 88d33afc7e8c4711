-- Every dump line with its fields `f`, its key, and the first fault that it has on its own.
WITH layouts(target_table, kinds, key_fields, required_fields) AS (
    VALUES ('shops', ['bigint', 'text50', 'float', 'text50'], 1, 1),
           ('employers', ['bigint', 'text100', 'bigint', 'double', 'int', 'text50'], 1, 2),
           ('deliv_vendors', ['bigint', 'text100', 'text50', 'int'], 1, 1),
           ('product', ['bigint', 'text50', 'bigint', 'date', 'bigint', 'double', 'float'], 1, 1),
           ('product_deliv', ['bigint', 'bigint', 'bigint', 'date', 'double', 'bigint'], 4, 4),
           ('visits', ['bigint', 'bigint', 'date', 'double', 'bigint', 'bigint'], 1, 1)
), lines AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(line_text, chr(9))] AS f
    FROM dump_rows LEFT JOIN layouts USING (target_table)
), cells AS (
    SELECT line_no, unnest(f) AS cell, unnest(kinds) AS kind FROM lines
), verdicts AS (
    SELECT line_no,
           bool_and(CASE kind
               WHEN 'bigint' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN 'int' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS INT) IS NOT NULL
               WHEN 'date' THEN cell SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(cell AS DATE) IS NOT NULL
               WHEN 'double' THEN cell SIMILAR TO '-?[\d.]+([eE][+-]?\d+)?'
                                  AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE
               WHEN 'float' THEN cell SIMILAR TO '-?[\d.]+([eE][+-]?\d+)?'
                                 AND isfinite(try_cast(cell AS FLOAT)) IS TRUE
           END) AS is_readable,
           bool_or(length(cell) > CASE kind WHEN 'text50' THEN 50 WHEN 'text100' THEN 100 END) AS is_long
    FROM cells WHERE cell IS NOT NULL GROUP BY line_no
)
SELECT line_no, target_table, f,
       [coalesce(try_cast(part AS BIGINT)::VARCHAR, part) FOR part IN f[:key_fields]] AS line_key,
       CASE WHEN kinds IS NULL THEN 'unknown_table'
            WHEN len(f) IS DISTINCT FROM len(kinds) THEN 'field_count'
            WHEN NOT is_readable THEN 'bad_value'
            WHEN list_count(f[:required_fields]) < required_fields THEN 'null_required'
            WHEN is_long THEN 'too_long' END AS fault
FROM lines LEFT JOIN verdicts USING (line_no)
