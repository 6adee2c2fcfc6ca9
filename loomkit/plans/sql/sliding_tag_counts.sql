-- Hashtag occurrences per 60-second window of arrival time sliding by 2 seconds.
WITH t AS (
    SELECT epoch_us(received_at) // 2000000 AS slot, UNNEST(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts
), c AS (
    SELECT to_timestamp((slot - k) * 2) AS window_start, tag, count(*)::BIGINT AS cnt
    FROM t, (SELECT UNNEST(range(0, 30)) AS k)
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, tag, cnt FROM c
