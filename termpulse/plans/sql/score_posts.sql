-- include: terms, lexicon, posts, mentions
SELECT t.post_id, t.ts, t.received_at, ps.score
FROM tokenized t JOIN post_scores ps ON ps.rid = t.rid
WHERE t.rid IN (SELECT rid FROM matches)
