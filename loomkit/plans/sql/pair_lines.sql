-- '(key,value)' lines of all records; NULL written as 'null'.
SELECT '(' || key || ',' || coalesce(value, 'null') || ')' AS line FROM kv_records
