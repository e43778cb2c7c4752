SELECT post_id, ts, received_at, user_id, lang, text, retweet_of FROM posts WHERE lang = 'en'
