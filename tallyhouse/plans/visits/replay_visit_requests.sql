-- uses: visit_fates
SELECT * EXCLUDE (deleted_by) FROM visit_fates WHERE deleted_by IS NULL
