-- Per sliding window, the first ten tags in descending tag order and the distinct tag count.
WITH t AS (
    SELECT epoch_us(received_at) // 2000000 AS slot, UNNEST(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts
), c AS (
    SELECT to_timestamp((slot - k) * 2) AS window_start, tag, count(*)::BIGINT AS cnt
    FROM t, (SELECT UNNEST(range(0, 30)) AS k)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
           row_number() OVER (PARTITION BY window_start ORDER BY tag DESC)::INTEGER AS pos,
           tag, cnt, count(*) OVER (PARTITION BY window_start)::BIGINT AS total_tags
    FROM c
) WHERE pos <= 10
