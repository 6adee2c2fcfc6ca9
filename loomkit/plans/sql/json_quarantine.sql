-- JSON bodies that are not valid JSON objects.
SELECT rec_id, body FROM people_json WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
