-- include: terms, lexicon, posts, mentions, sliding
SELECT window_start,
       count(*) FILTER (WHERE rating <= 0.2)::BIGINT AS danger,
       count(*) FILTER (WHERE rating > 0.2 AND rating <= 0.4)::BIGINT AS warning,
       count(*) FILTER (WHERE rating > 0.4 AND rating < 0.6)::BIGINT AS info,
       count(*) FILTER (WHERE rating >= 0.6)::BIGINT AS success
FROM ratings GROUP BY window_start
