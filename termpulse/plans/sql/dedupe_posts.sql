SELECT post_id, ts, received_at, user_id, lang, text, retweet_of FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
