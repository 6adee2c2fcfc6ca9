-- Hashtag counts numbered by descending tag.
SELECT tag, cnt, row_number() OVER (ORDER BY tag DESC)::BIGINT AS pos
FROM (SELECT tag, count(*)::BIGINT AS cnt FROM (SELECT UNNEST(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts) GROUP BY tag)
