-- include: terms, lexicon, posts, mentions, sliding
SELECT window_start, term_id, rating,
       CASE WHEN rating <= 0.2 THEN 'danger' WHEN rating <= 0.4 THEN 'warning' WHEN rating < 0.6 THEN 'info' ELSE 'success' END AS band
FROM ratings
