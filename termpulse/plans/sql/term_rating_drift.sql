-- include: terms, lexicon, posts, mentions
WITH daily AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, term_id, count(*)::BIGINT AS mentions, sum(score)::BIGINT AS score_sum,
           1 / (1 + exp(-2 * sum(score)::DOUBLE / count(*))) AS rating
    FROM mentions WHERE ts IS NOT NULL GROUP BY 1, term_id
), trail AS (
    SELECT *, sum(score_sum) OVER w AS ts_sum, sum(mentions) OVER w AS ts_n
    FROM daily
    WINDOW w AS (PARTITION BY term_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT day, term_id, rating, mentions,
       CASE WHEN ts_n > 0 THEN 1 / (1 + exp(-2 * ts_sum::DOUBLE / ts_n)) END AS trailing_rating,
       coalesce(ts_n, 0)::BIGINT AS trailing_mentions,
       rating - CASE WHEN ts_n > 0 THEN 1 / (1 + exp(-2 * ts_sum::DOUBLE / ts_n)) END AS drift
FROM trail
