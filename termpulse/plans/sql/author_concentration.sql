-- include: terms, lexicon, posts, mentions
WITH per_author AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, term_id, user_id, count(*) AS n
    FROM mentions WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, term_id, user_id
)
SELECT day, term_id, sum(n) OVER (PARTITION BY day, term_id)::BIGINT AS mentions, user_id AS top_user_id,
       n::BIGINT AS top_user_mentions, n / sum(n) OVER (PARTITION BY day, term_id) AS top_share
FROM per_author
QUALIFY row_number() OVER (PARTITION BY day, term_id ORDER BY n DESC, user_id) = 1
