-- Posts joined by replies. Following replies from a post ends at a post that answers none, or in a circle.
WITH RECURSIVE p AS (
    SELECT post_id, any_value(reply_to) AS reply_to, any_value(author) AS author, any_value(created_at) AS created_at
    FROM posts GROUP BY post_id
), link AS (
    SELECT post_id, reply_to FROM p WHERE reply_to <> post_id AND reply_to IN (SELECT post_id FROM p)
), above(post_id, over) AS (
    SELECT post_id, reply_to FROM link
    UNION
    SELECT above.post_id, link.reply_to FROM above JOIN link ON link.post_id = above.over
), ends AS (
    SELECT post_id FROM p WHERE post_id NOT IN (SELECT post_id FROM link)
    UNION SELECT post_id FROM above WHERE post_id = over
), placed AS (
    SELECT post_id, min(over) AS top
    FROM (SELECT * FROM above UNION SELECT post_id, post_id FROM p) WHERE over IN (SELECT post_id FROM ends) GROUP BY post_id
)
SELECT min(post_id) AS thread_id, count(*)::BIGINT AS n_posts, count(DISTINCT author)::BIGINT AS n_authors,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM placed JOIN p USING (post_id) GROUP BY top
