-- include: results
WITH latest_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY feed, name ORDER BY seq DESC, pos DESC) = 1
)
SELECT feed, (rank() OVER (PARTITION BY feed ORDER BY sentiment DESC))::INTEGER AS rank, name AS term_id,
       display_name, image AS image_url, sentiment AS rating, occurence AS mentions, change,
       CASE WHEN sentiment <= 0.2 THEN 'danger' WHEN sentiment <= 0.4 THEN 'warning' WHEN sentiment < 0.6 THEN 'info' ELSE 'success' END AS band,
       emitted_at AS last_update,
       (epoch_us((SELECT max(emitted_at) FROM feed_results)) - epoch_us(emitted_at)) / 1e6 AS age_seconds
FROM latest_changes
