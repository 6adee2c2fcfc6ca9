-- Every hashtag occurrence with its post id and arrival time.
SELECT post_id, received_at, UNNEST(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts
