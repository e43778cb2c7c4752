-- include: terms, lexicon, posts, mentions
WITH r AS (
    SELECT rid, epoch_us(ts) AS tu,
           max(epoch_us(ts)) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000000 AS wm
    FROM post_rows WHERE ts IS NOT NULL
), on_time AS (
    SELECT m.* FROM mentions m JOIN r ON r.rid = m.rid WHERE r.wm IS NULL OR r.tu >= r.wm
), w AS (
    SELECT k, term_id, sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS mentions
    FROM (SELECT term_id, score, epoch_us(ts) // 8000000 - unnest(range(0, 5)) AS k FROM on_time)
    GROUP BY k, term_id
)
SELECT make_timestamp(k * 8000000) AS window_start, make_timestamp(k * 8000000 + 40000000) AS window_end, w.term_id,
       t.display_name, t.image_url, score_sum, mentions, 1 / (1 + exp(-2 * score_sum::DOUBLE / mentions)) AS rating
FROM w JOIN terms t ON t.term_id = w.term_id
