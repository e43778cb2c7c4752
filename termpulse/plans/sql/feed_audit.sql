-- include: posts, terms, lexicon, mentions, sliding, results
WITH found AS (
    SELECT feed, make_timestamp(epoch_us(emitted_at) // 8000000 * 8000000) AS window_end, name AS term_id, sentiment, occurence
    FROM results QUALIFY row_number() OVER (PARTITION BY feed, window_end, name ORDER BY seq DESC, pos DESC) = 1
),
pairs AS (
    SELECT feed, window_end::DATE AS day, r.term_id IS NOT NULL AS paired,
           coalesce(occurence = mentions AND abs(sentiment - rating) <= 1e-6, false) AS agrees
    FROM found f LEFT JOIN ratings r USING (window_end, term_id)
),
by_day AS (
    SELECT feed, day, count(*) FILTER (paired AND agrees) AS confirmed, count(*) FILTER (paired AND NOT agrees) AS wrong,
           count(*) FILTER (NOT paired) AS unfounded
    FROM pairs GROUP BY ALL
),
due AS (
    SELECT feed, day, n FROM (SELECT DISTINCT feed FROM feed_results), (SELECT window_end::DATE AS day, count(*) AS n FROM ratings GROUP BY ALL)
)
SELECT feed, day, coalesce(confirmed, 0) AS confirmed, coalesce(wrong, 0) AS wrong, coalesce(unfounded, 0) AS unfounded,
       coalesce(n, 0) - coalesce(confirmed, 0) - coalesce(wrong, 0) AS missing
FROM by_day FULL JOIN due USING (feed, day)
