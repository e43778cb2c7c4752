SELECT post_id, received_at, regexp_replace(text, '^[^a-z]+|[^a-z]+$', '', 'g') AS cleaned FROM posts
