-- uses: valid_patches
SELECT request_id, r.received_at AS dt, r.day_gen_store,
       new_launched AS launched, new_gen_records AS gen_records,
       CASE WHEN v.received_at IS NOT NULL THEN NULL
            WHEN r.launched NOT IN ('True', 'False') THEN 'bad_launched'
            WHEN r.gen_records IS NOT NULL THEN 'bad_gen_records'
            ELSE 'nothing_to_change' END AS problem
FROM api_requests r LEFT JOIN valid_patches v USING (request_id)
WHERE route = 'patch'
