SELECT file_id, written_at, id AS settings_id, dt AS settings_dt, launched, gen_records
FROM visit_increments LEFT JOIN day_gen_visits_config ON dt <= written_at
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY dt DESC, id DESC) = 1
