SELECT
    path,
    string_split(path, '/')[-1] AS file_name,
    regexp_full_match(file_name, 'raw_[1-9][0-9]{3}_([1-9]|1[0-2])[.]parquet') AS is_landed,
    if(is_landed, regexp_extract(file_name, '[0-9]{4}'), NULL)::INT AS file_year,
    if(is_landed, regexp_extract(file_name, '_([0-9]+)[.]', 1), NULL)::INT AS file_month
FROM landed_files
