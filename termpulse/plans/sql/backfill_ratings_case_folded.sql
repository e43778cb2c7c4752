-- include: terms, lexicon, posts_folded, mentions, sliding
SELECT r.window_start, r.window_end, r.term_id, t.display_name, t.image_url, r.score_sum, r.mentions, r.rating
FROM ratings r JOIN terms t ON t.term_id = r.term_id
