-- include: terms, lexicon, posts, mentions
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, term_id, count(*)::BIGINT AS mentions,
       count(DISTINCT user_id)::BIGINT AS authors, count(retweet_of)::BIGINT AS reposts, sum(score)::BIGINT AS score_sum
FROM mentions WHERE ts IS NOT NULL GROUP BY 1, term_id
