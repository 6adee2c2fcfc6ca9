-- Per word and file: occurrences, and the line of the first one (lines end at LF).
WITH lines AS (
    SELECT path, UNNEST(string_split(content, chr(10))) AS line,
           UNNEST(range(1, len(string_split(content, chr(10))) + 1)) AS line_no
    FROM text_files
)
SELECT word, path, count(*)::BIGINT AS cnt, min(line_no)::BIGINT AS first_line
FROM (SELECT path, line_no, UNNEST(regexp_extract_all(line, '[^ \t\n\r\x0c]+')) AS word FROM lines)
GROUP BY word, path
