-- Every post once, with the UTC date of its creation. Rows that share a post id are equal.
SELECT DISTINCT (created_at AT TIME ZONE 'UTC')::DATE AS day, post_id, created_at, received_at, author, lang, client, reply_to, text
FROM posts
