SELECT post_id, received_at, regexp_replace(lower(text), '^[^a-z]+|[^a-z]+$', '', 'g') AS cleaned FROM posts
