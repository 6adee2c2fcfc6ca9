-- Word occurrences per 5-second epoch-aligned window of arrival time.
WITH w AS (
    SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS window_start, UNNEST(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM posts
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*)::BIGINT AS cnt
FROM w GROUP BY window_start, word
