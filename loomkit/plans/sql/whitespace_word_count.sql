-- Occurrences of each whitespace-separated token over whole text files.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT UNNEST(regexp_extract_all(content, '[^ \t\n\r\x0c]+')) AS word FROM text_files)
GROUP BY word
