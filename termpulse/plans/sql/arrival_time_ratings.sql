-- include: terms, lexicon, posts, mentions
SELECT make_timestamp(k * 8000000) AS window_start, make_timestamp(k * 8000000 + 40000000) AS window_end, term_id,
       sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS mentions,
       1 / (1 + exp(-2 * sum(score)::DOUBLE / count(*))) AS rating
FROM (SELECT term_id, score, epoch_us(received_at) // 8000000 - unnest(range(0, 5)) AS k FROM mentions)
GROUP BY k, term_id
