-- include: terms, lexicon, posts, mentions, sliding
WITH hist AS (
    SELECT *, coalesce(rating - lag(rating) OVER (PARTITION BY term_id ORDER BY window_end), 0) AS change FROM ratings
), latest AS (
    SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY term_id ORDER BY window_end DESC) = 1
)
SELECT (rank() OVER (ORDER BY l.rating DESC))::INTEGER AS rank, l.term_id, t.display_name, t.image_url, l.rating, l.mentions,
       l.change,
       CASE WHEN l.rating <= 0.2 THEN 'danger' WHEN l.rating <= 0.4 THEN 'warning' WHEN l.rating < 0.6 THEN 'info' ELSE 'success' END AS band,
       l.window_end AS last_update
FROM latest l JOIN terms t ON t.term_id = l.term_id
