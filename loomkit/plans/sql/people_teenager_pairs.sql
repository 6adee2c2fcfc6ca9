-- (name, age) of valid 'name, age' lines with an age from 13 to 19.
WITH p AS (
    SELECT line_id, string_split(value, ',') AS f FROM people_lines
), parsed AS (
    SELECT line_id, f[1] AS name, trim(f[2], ' ' || chr(9)) AS a FROM p WHERE len(f) >= 2
), valid AS (
    SELECT line_id, name, TRY_CAST(a AS INTEGER) AS age FROM parsed WHERE regexp_full_match(a, '[+-]?[0-9]+')
)
SELECT name, age FROM valid WHERE age BETWEEN 13 AND 19
