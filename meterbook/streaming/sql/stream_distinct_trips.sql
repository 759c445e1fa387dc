SELECT DISTINCT * EXCLUDE (loaded_at, file_year, file_month) FROM loaded
