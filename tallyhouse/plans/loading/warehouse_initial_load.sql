-- uses: dump_constraint_violations, checked_dump_lines
SELECT target_table,
       count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
       coalesce(sum(len(f) - list_count(f)) FILTER (reason IS NULL), 0)::BIGINT AS null_cells,
       if(target_table = 'product_deliv', NULL,
          coalesce(max(try_cast(f[1] AS BIGINT)) FILTER (reason IS NULL), 0) + 1) AS sequence_value
FROM unnest(['shops', 'employers', 'deliv_vendors', 'product', 'product_deliv', 'visits']) t(target_table)
LEFT JOIN checked_dump_lines USING (target_table)
LEFT JOIN dump_constraint_violations USING (target_table, line_no)
GROUP BY target_table
