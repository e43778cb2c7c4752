-- include: terms, lexicon, posts, mentions
SELECT (SELECT count(*) FROM posts)::BIGINT AS input_rows,
       (SELECT count(*) FROM posts WHERE lang = 'en')::BIGINT AS english_rows,
       (SELECT count(*) FROM tokenized)::BIGINT AS nonempty_rows,
       (SELECT count(DISTINCT rid) FROM matches)::BIGINT AS matched_rows,
       (SELECT count(*) FROM mentions)::BIGINT AS mention_rows,
       (SELECT count(*) FROM post_scores WHERE score > 0 AND rid IN (SELECT rid FROM matches))::BIGINT AS positive_rows,
       (SELECT count(*) FROM post_scores WHERE score < 0 AND rid IN (SELECT rid FROM matches))::BIGINT AS negative_rows
