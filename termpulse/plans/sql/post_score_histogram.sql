-- include: terms, lexicon, posts, mentions
SELECT ps.score, count(*)::BIGINT AS posts FROM post_scores ps WHERE ps.rid IN (SELECT rid FROM matches) GROUP BY ps.score
