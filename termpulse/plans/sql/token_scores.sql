-- include: lexicon, posts
SELECT t.post_id, t.received_at, x.tok AS token, coalesce(l.score, 0) AS score
FROM token_rows x JOIN tokenized t ON t.rid = x.rid LEFT JOIN lexicon l ON l.word = x.tok
