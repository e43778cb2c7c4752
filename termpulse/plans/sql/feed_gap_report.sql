-- include: posts, terms, lexicon, mentions, results
WITH feed_terms AS (SELECT DISTINCT feed, name AS term_id FROM results),
gaps AS (
    SELECT feed, emitted_at AS gap_start, lead(emitted_at) OVER (PARTITION BY feed ORDER BY emitted_at) AS gap_end
    FROM (SELECT DISTINCT feed, emitted_at FROM feed_results)
)
SELECT g.feed, g.gap_start, g.gap_end, count(*)::BIGINT AS mentions
FROM mentions m JOIN feed_terms t USING (term_id)
JOIN gaps g ON g.feed = t.feed AND g.gap_start <= m.received_at AND (g.gap_end IS NULL OR g.gap_end > m.received_at + INTERVAL 40 SECOND)
WHERE m.received_at + INTERVAL 40 SECOND <= (SELECT max(received_at) FROM posts)
GROUP BY ALL
