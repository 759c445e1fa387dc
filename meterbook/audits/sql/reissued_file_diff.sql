SELECT
    file_year,
    file_month,
    * EXCLUDE (edition, loaded_at, file_year, file_month),
    count(*) FILTER (edition = 'loaded') AS loaded_copies,
    count(*) FILTER (edition = 'offered') AS offered_copies
FROM editions
SEMI JOIN loaded USING (file_year, file_month)
SEMI JOIN offered USING (file_year, file_month)
GROUP BY ALL
HAVING loaded_copies <> offered_copies
