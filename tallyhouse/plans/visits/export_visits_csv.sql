SELECT 'visits_incr_' || coalesce(strftime(visit_date, '%Y%m01_0000'), 'undated') AS batch_label,
       * EXCLUDE (id)
FROM visits
