-- include: terms, lexicon, posts, mentions
SELECT a.term_id AS term_a, b.term_id AS term_b, count(*)::BIGINT AS posts, sum(a.score)::BIGINT AS score_sum
FROM mentions a JOIN mentions b ON a.rid = b.rid AND a.term_id < b.term_id
GROUP BY a.term_id, b.term_id
