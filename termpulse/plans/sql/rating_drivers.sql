-- include: posts, terms, lexicon, mentions
WITH whole AS (SELECT term_id, sum(score) AS s, count(*) AS n FROM mentions GROUP BY ALL),
uses AS (
    SELECT m.term_id, l.word, l.score AS word_score, sum(m.score) AS s, count(*)::BIGINT AS mentions
    FROM mentions m JOIN token_rows x USING (rid) JOIN lexicon l ON l.word = x.tok AND l.score <> 0
    GROUP BY ALL
)
SELECT term_id, word, word_score, mentions, 1 / (1 + exp(-2 * w.s::DOUBLE / n)) AS rating,
       CASE WHEN n > mentions THEN 1 / (1 + exp(-2 * (w.s - u.s)::DOUBLE / (n - mentions))) END AS rating_without
FROM uses u JOIN whole w USING (term_id)
