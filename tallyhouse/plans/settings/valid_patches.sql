SELECT request_id, received_at, day_gen_store,
       launched = 'True' AS new_launched, try_cast(gen_records AS SMALLINT) AS new_gen_records
FROM api_requests
WHERE route = 'patch' AND coalesce(launched, gen_records) IS NOT NULL
  AND (launched IS NULL OR launched IN ('True', 'False'))
  AND (gen_records IS NULL OR gen_records SIMILAR TO '-?\d+' AND new_gen_records IS NOT NULL)
