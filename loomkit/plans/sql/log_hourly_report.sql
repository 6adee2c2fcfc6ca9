-- Valid log lines per hour, component and level.
WITH f AS (
    SELECT replace(content, chr(13) || chr(10), chr(10)) AS c FROM text_files WHERE ends_with(path, '.log')
), lines AS (
    SELECT UNNEST(string_split(CASE WHEN ends_with(c, chr(10)) THEN left(c, length(c) - 1) ELSE c END, chr(10))) AS line
    FROM f WHERE c <> ''
), parts AS (
    SELECT regexp_extract(line, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ :]+) ([^ :]+): .*$', ['at', 'level', 'component']) AS r
    FROM lines
)
SELECT date_trunc('hour', TRY_CAST(r.at || '+00' AS TIMESTAMPTZ)) AS hour, r.component AS component, r.level AS level, count(*)::BIGINT AS cnt
FROM parts WHERE TRY_CAST(r.at || '+00' AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL
