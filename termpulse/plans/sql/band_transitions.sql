-- include: terms, lexicon, posts, mentions, sliding
WITH banded AS (
    SELECT term_id, window_start, rating,
           CASE WHEN rating <= 0.2 THEN 'danger' WHEN rating <= 0.4 THEN 'warning' WHEN rating < 0.6 THEN 'info' ELSE 'success' END AS band
    FROM ratings
), lagged AS (
    SELECT *, lag(band) OVER (PARTITION BY term_id ORDER BY window_start) AS from_band FROM banded
)
SELECT term_id, window_start, from_band, band AS to_band, rating FROM lagged WHERE from_band IS NOT NULL AND from_band <> band
