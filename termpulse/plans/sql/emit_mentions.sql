-- include: terms, lexicon, posts, mentions
SELECT post_id, ts, received_at, user_id, term_id, score FROM mentions
