-- 'Name: ..., City: ...' labels of valid JSON people; missing parts print 'null'.
SELECT rec_id, 'Name: ' || coalesce(body ->> '$.name', 'null') || ', City: ' || coalesce(body ->> '$.address.city', 'null') AS label
FROM people_json WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
