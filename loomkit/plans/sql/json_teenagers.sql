-- JSON people whose age is a JSON number from 13 to 19.
WITH d AS (SELECT rec_id, body FROM people_json WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT rec_id, body ->> '$.name' AS name, (body ->> '$.age')::DOUBLE AS age
FROM d
WHERE json_type(body, '$.age') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND (body ->> '$.age')::DOUBLE BETWEEN 13 AND 19
