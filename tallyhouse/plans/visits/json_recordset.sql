-- uses: request_records
SELECT * EXCLUDE (received_at) FROM request_records WHERE record_no IS NOT NULL
