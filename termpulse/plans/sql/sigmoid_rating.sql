-- include: terms, lexicon, posts, mentions
SELECT term_id, sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS mentions,
       1 / (1 + exp(-2 * sum(score)::DOUBLE / count(*))) AS rating
FROM mentions GROUP BY term_id
