-- include: terms, lexicon, posts, mentions, sliding
SELECT window_start, window_end, term_id, rating, mentions,
       coalesce(rating - lag(rating) OVER (PARTITION BY term_id ORDER BY window_start), 0) AS change
FROM ratings
