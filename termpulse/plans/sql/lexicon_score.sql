-- include: lexicon, posts
SELECT t.post_id, t.received_at, coalesce(sum(DISTINCT l.score), 0)::BIGINT AS score
FROM tokenized t LEFT JOIN token_rows x ON x.rid = t.rid LEFT JOIN lexicon l ON l.word = x.tok
GROUP BY t.rid, t.post_id, t.received_at
