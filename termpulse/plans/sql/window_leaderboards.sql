-- include: terms, lexicon, posts, mentions, sliding
SELECT window_start, term_id, rating, mentions,
       (rank() OVER (PARTITION BY window_start ORDER BY rating DESC))::INTEGER AS rank,
       (count(*) OVER (PARTITION BY window_start))::BIGINT AS terms_in_window
FROM ratings
