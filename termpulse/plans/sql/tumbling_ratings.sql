-- include: terms, lexicon, posts, mentions
SELECT make_timestamp(k * 40000000) AS window_start, make_timestamp((k + 1) * 40000000) AS window_end, term_id,
       sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS mentions,
       1 / (1 + exp(-2 * sum(score)::DOUBLE / count(*))) AS rating
FROM (SELECT term_id, score, epoch_us(ts) // 40000000 AS k FROM mentions WHERE ts IS NOT NULL)
GROUP BY k, term_id
