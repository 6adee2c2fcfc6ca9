-- Occurrences of each hashtag over all posts.
SELECT tag, count(*)::BIGINT AS cnt FROM (SELECT UNNEST(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts) GROUP BY tag
