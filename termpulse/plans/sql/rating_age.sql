-- include: results
SELECT feed, name AS term_id, emitted_at AS last_update,
       (epoch_us((SELECT max(emitted_at) FROM feed_results)) - epoch_us(emitted_at)) / 1e6 AS age_seconds
FROM latest
