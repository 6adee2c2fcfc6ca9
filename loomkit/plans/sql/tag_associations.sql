-- Pairs of different hashtags in one post, each post counted once, with their overlap.
WITH once AS (
    SELECT post_id, list_distinct(list_filter(string_split(any_value(text), ' '), lambda x: starts_with(x, '#'))) AS tags
    FROM posts GROUP BY post_id
), t AS (SELECT post_id, UNNEST(tags) AS tag FROM once),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
shared AS (
    SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_both
    FROM t x JOIN t y ON x.post_id = y.post_id AND x.tag < y.tag GROUP BY ALL
)
SELECT tag_a, tag_b, n_both, a.n AS n_a, b.n AS n_b, n_both::DOUBLE / (a.n + b.n - n_both) AS jaccard
FROM shared JOIN n a ON a.tag = tag_a JOIN n b ON b.tag = tag_b
