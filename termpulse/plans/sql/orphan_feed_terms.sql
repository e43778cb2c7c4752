-- include: terms, results
SELECT feed, name AS term_id, count(*)::BIGINT AS results, min(seq) AS first_seq, max(seq) AS last_seq
FROM results WHERE name NOT IN (SELECT term_id FROM terms) GROUP BY feed, name
