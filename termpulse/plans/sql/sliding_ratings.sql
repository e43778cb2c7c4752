-- include: terms, lexicon, posts, mentions, sliding
SELECT window_start, window_end, term_id, score_sum, mentions, rating FROM ratings
