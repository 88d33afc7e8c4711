-- uses: latest_settings
SELECT c.day_gen_store,
       (SELECT max(id) + 1 FROM day_gen_visits_config) + row_number() OVER (ORDER BY c.day_gen_store) AS id,
       true AS launched, source_schema, gen_store_schema, external_day_gen_store,
       '{"employers": {"id": {"type": "primary", "data_type": "Integer", "function": "all"}}, '
       || '"visits": {"line_size": {"type": "extra", "data_type": "Float", "function": "random_range"}}, '
       || '"product": {"id": {"type": "extra", "data_type": "Integer", "function": "all"}}, '
       || '"shops": {"id": {"type": "extra", "data_type": "Integer", "function": "all"}}}' AS source_tables,
       500::SMALLINT AS extra_columns_length_limit, 1::SMALLINT AS gen_records,
       max(c.dt) OVER () + INTERVAL 1 SECOND AS dt
FROM day_gen_visits_config c SEMI JOIN latest_settings USING (id)
