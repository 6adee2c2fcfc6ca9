-- Seed counts plus word occurrences over all posts.
WITH w AS (
    SELECT word, count(*)::BIGINT AS cnt FROM (SELECT UNNEST(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM posts) GROUP BY word
)
SELECT coalesce(w.word, s.word) AS word, (coalesce(s.n, 0) + coalesce(w.cnt, 0))::BIGINT AS cnt
FROM w FULL OUTER JOIN initial_counts s ON w.word = s.word
