-- uses: latest_settings, valid_patches
SELECT s.day_gen_store,
       coalesce(arg_max(new_launched, (received_at, request_id)), launched) AS launched,
       coalesce(arg_max(new_gen_records, (received_at, request_id)), gen_records)::SMALLINT AS gen_records,
       count(request_id) AS patches, coalesce(max(received_at), dt) AS changed_at
FROM latest_settings s
LEFT JOIN valid_patches p ON p.day_gen_store = s.day_gen_store AND p.received_at >= s.dt
GROUP BY s.day_gen_store, s.launched, s.gen_records, s.dt
