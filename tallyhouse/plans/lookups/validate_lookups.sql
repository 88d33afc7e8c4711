-- uses: lookup_requests
SELECT request_id,
       array_to_string(list_sort(list_distinct(string_split(replace(asked, ' ', ''), ','))), ',') AS names,
       start_day, end_day, problem
FROM lookup_requests
