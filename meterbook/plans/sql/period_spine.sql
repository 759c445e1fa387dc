SELECT run_id, year_month, 'ok' AS status, source_name, landed_name FROM requested
UNION ALL
SELECT run_id, NULL, if(ends[1] > ends[2], 'empty', 'invalid'), NULL, NULL
FROM bounds
WHERE (ends[1] <= ends[2]) IS NOT TRUE
