SELECT
    * EXCLUDE (edition),
    year_month IN (SELECT printf('%04d-%02d', file_year, file_month) FROM offered) AS recomputed
FROM monthly_marts
WHERE edition = 'reloaded'
