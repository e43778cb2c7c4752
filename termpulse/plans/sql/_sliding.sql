sliding AS (
    SELECT k, term_id, sum(score)::BIGINT AS score_sum, count(*)::BIGINT AS mentions
    FROM (SELECT term_id, score, epoch_us(ts) // 8000000 - unnest(range(0, 5)) AS k FROM mentions WHERE ts IS NOT NULL)
    GROUP BY k, term_id
),
ratings AS (
    SELECT make_timestamp(k * 8000000) AS window_start, make_timestamp(k * 8000000 + 40000000) AS window_end,
           term_id, score_sum, mentions, 1 / (1 + exp(-2 * score_sum::DOUBLE / mentions)) AS rating
    FROM sliding
)
