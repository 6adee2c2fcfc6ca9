-- 'name, age' lines with fewer than two fields or an age that is not a 32-bit integer.
WITH p AS (
    SELECT line_id, value, string_split(value, ',') AS f FROM people_lines
), parsed AS (
    SELECT line_id, value, CASE WHEN len(f) >= 2 THEN trim(f[2], ' ' || chr(9)) END AS a FROM p
)
SELECT line_id, value FROM parsed
WHERE a IS NULL OR NOT regexp_full_match(a, '[+-]?[0-9]+') OR TRY_CAST(a AS INTEGER) IS NULL
