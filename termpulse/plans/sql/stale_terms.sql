-- include: terms, lexicon, posts, mentions
WITH horizon AS (SELECT max(ts) AS as_of FROM posts), last AS (
    SELECT term_id, max(ts) AS last_mention FROM mentions WHERE ts IS NOT NULL GROUP BY term_id
)
SELECT t.term_id, l.last_mention, (epoch_us(a.as_of) - epoch_us(l.last_mention)) / 1e6 AS silent_seconds
FROM terms t LEFT JOIN last l ON l.term_id = t.term_id, horizon a
WHERE l.last_mention IS NULL OR l.last_mention < a.as_of - INTERVAL 1 HOUR
