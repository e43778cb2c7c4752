-- include: terms, lexicon, posts, mentions
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, m.term_id, t.display_name, count(*)::BIGINT AS mentions,
       sum(score)::BIGINT AS score_sum, 1 / (1 + exp(-2 * sum(score)::DOUBLE / count(*))) AS rating,
       count(*) FILTER (WHERE score > 0)::BIGINT AS positive, count(*) FILTER (WHERE score < 0)::BIGINT AS negative,
       count(DISTINCT user_id)::BIGINT AS authors
FROM mentions m JOIN terms t ON t.term_id = m.term_id WHERE ts IS NOT NULL GROUP BY 1, m.term_id, t.display_name
