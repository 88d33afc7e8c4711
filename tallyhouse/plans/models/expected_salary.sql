WITH staff AS (
    SELECT *, coalesce(lower(trim(departament, ' ')), '') AS department,
           salary > 0 AND years_exp IS NOT NULL AS trains
    FROM employers
), centred AS (
    SELECT *, avg(salary) FILTER (trains) OVER (PARTITION BY department) AS mean_salary,
           years_exp - avg(years_exp) FILTER (trains) OVER (PARTITION BY department) AS extra_years
    FROM staff
), fitted AS (
    SELECT id, salary, mean_salary + extra_years * (
        SELECT coalesce(sum(extra_years * salary) / nullif(sum(extra_years * extra_years), 0), 0)
        FROM centred WHERE trains
    ) AS expected_salary
    FROM centred
)
SELECT id, expected_salary, if(expected_salary > 0, salary / expected_salary, NULL) AS pay_ratio
FROM fitted
