-- include: terms, lexicon, posts, mentions, sliding
SELECT r.window_start, r.term_id, t.display_name, t.image_url, r.rating, r.mentions
FROM ratings r JOIN terms t ON t.term_id = r.term_id
