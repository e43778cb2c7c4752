matches AS (
    SELECT DISTINCT x.rid, s.term_id FROM token_rows x JOIN term_synonyms s ON s.synonym = x.tok
),
post_scores AS (
    SELECT t.rid, coalesce(sum(DISTINCT l.score), 0)::BIGINT AS score
    FROM tokenized t LEFT JOIN token_rows x ON x.rid = t.rid LEFT JOIN lexicon l ON l.word = x.tok
    GROUP BY t.rid
),
mentions AS MATERIALIZED (
    SELECT t.rid, t.post_id, t.ts, t.received_at, t.user_id, t.retweet_of, m.term_id, ps.score
    FROM matches m JOIN tokenized t ON t.rid = m.rid JOIN post_scores ps ON ps.rid = m.rid
)
