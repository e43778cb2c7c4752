-- include: terms, posts
SELECT t.post_id, t.received_at, m.term_id
FROM (SELECT DISTINCT x.rid, s.term_id FROM token_rows x JOIN term_synonyms s ON s.synonym = x.tok) m
JOIN tokenized t ON t.rid = m.rid
