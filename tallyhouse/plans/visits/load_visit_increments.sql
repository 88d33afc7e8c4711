-- uses: increment_lines
SELECT file_id, record_no, 'visits_incr_' || strftime(written_at, '%Y%m%d_%H%M') AS batch_label,
       (SELECT coalesce(max(id), 0) + 1 FROM visits)
           + row_number() OVER (ORDER BY written_at, file_id, record_no) AS id,
       product_id, visit_date, line_size, employer_id, shop_id
FROM increment_lines
WHERE file_id NOT IN (SELECT file_id FROM increment_lines WHERE NOT is_sound)
