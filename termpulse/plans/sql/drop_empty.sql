-- include: posts
SELECT post_id, ts, received_at, cleaned FROM tokenized
