-- include: posts
SELECT post_id, received_at, tokens FROM tokenized
