-- uses: checked_dump_lines
SELECT line_no, target_table, coalesce(fault, 'repeated_key') AS reason
FROM checked_dump_lines
QUALIFY fault IS NOT NULL OR line_no > min(line_no) OVER (PARTITION BY target_table, line_key, fault)
