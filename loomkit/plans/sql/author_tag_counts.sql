-- Occurrences of each hashtag per author.
SELECT author, tag, count(*)::BIGINT AS cnt
FROM (SELECT author, UNNEST(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts)
GROUP BY author, tag
