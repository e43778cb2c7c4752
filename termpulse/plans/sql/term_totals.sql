-- include: terms, lexicon, posts, mentions
SELECT term_id, sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS mentions FROM mentions GROUP BY term_id
