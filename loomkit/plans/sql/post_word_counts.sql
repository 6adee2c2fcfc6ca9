-- Word occurrences over all posts.
SELECT word, count(*)::BIGINT AS cnt FROM (SELECT UNNEST(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM posts) GROUP BY word
