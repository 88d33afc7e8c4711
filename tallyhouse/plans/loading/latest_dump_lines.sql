-- uses: checked_dump_lines
FROM checked_dump_lines
WHERE fault IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY target_table, line_key)
