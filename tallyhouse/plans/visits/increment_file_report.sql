-- uses: increment_lines
WITH tallies AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (NOT is_sound) AS bad,
           min(record_no::BIGINT + 1) FILTER (NOT is_sound) AS first_bad_line,
           count(*) FILTER (is_sound AND visit_date < written_at::DATE) AS late
    FROM increment_lines GROUP BY file_id
)
SELECT file_id,
       CASE WHEN total IS NULL THEN 'empty' WHEN bad > 0 THEN 'rejected' ELSE 'accepted' END AS status,
       coalesce(total, 0) AS data_lines, coalesce(bad, 0) AS bad_lines, first_bad_line,
       coalesce(late, 0) AS late_lines,
       if(total IS NULL, NULL, nullif(min(file_id) OVER (PARTITION BY csv_text), file_id)) AS copy_of
FROM visit_increments LEFT JOIN tallies USING (file_id)
