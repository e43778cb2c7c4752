-- include: terms, posts
SELECT t.post_id, t.ts, t.received_at, t.cleaned
FROM tokenized t
WHERE t.rid IN (SELECT x.rid FROM token_rows x JOIN term_synonyms s ON s.synonym = x.tok)
