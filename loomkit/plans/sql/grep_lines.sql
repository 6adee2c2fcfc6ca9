-- Lines containing the keyword 'Spark' with their file and line number.
WITH f AS (
    SELECT path, replace(content, chr(13) || chr(10), chr(10)) AS c FROM text_files
), b AS (
    SELECT path, CASE WHEN ends_with(c, chr(10)) THEN left(c, length(c) - 1) ELSE c END AS body
    FROM f WHERE c <> ''
), lines AS (
    SELECT path, UNNEST(string_split(body, chr(10))) AS line,
           UNNEST(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
    FROM b
)
SELECT path, line_no::BIGINT AS line_no, line FROM lines WHERE contains(line, 'Spark')
