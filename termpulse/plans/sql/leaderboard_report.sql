-- include: results
WITH latest_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY feed, name ORDER BY seq DESC, pos DESC) = 1
), board AS (
    SELECT feed, (rank() OVER (PARTITION BY feed ORDER BY sentiment DESC))::INTEGER AS rank, name AS term_id,
           image AS image_url, occurence AS mentions, display_name,
           CASE WHEN sentiment <= 0.2 THEN 'danger' WHEN sentiment <= 0.4 THEN 'warning' WHEN sentiment < 0.6 THEN 'info' ELSE 'success' END AS band,
           sentiment, change, (epoch_us((SELECT max(emitted_at) FROM feed_results)) - epoch_us(emitted_at)) / 1e6 AS age
    FROM latest_changes
)
SELECT feed, rank, term_id, image_url, mentions, display_name, band,
       round(sentiment::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS rating_2,
       round(change::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS change_2,
       round(age::VARCHAR::DECIMAL(38, 18), 0)::BIGINT AS age_0
FROM board
