-- The lookups with their dates read and their punctuation removed.
WITH typed AS (
    SELECT *, translate(products_text, '.!?''"', '') AS asked,
           if(start_date SIMILAR TO '\d{4}-\d\d?-\d\d?' AND start_date NOT LIKE '0000%',
              try_cast(start_date AS DATE), NULL) AS start_day,
           if(end_date SIMILAR TO '\d{4}-\d\d?-\d\d?' AND end_date NOT LIKE '0000%',
              try_cast(end_date AS DATE), NULL) AS end_day
    FROM api_requests WHERE route = 'lookup'
)
SELECT request_id, asked, start_day, end_day,
       CASE WHEN products_text IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'missing_field'
            WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
            WHEN start_day > end_day THEN 'start_after_end' END AS problem
FROM typed
