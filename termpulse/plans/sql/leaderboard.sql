-- include: results
SELECT feed, (rank() OVER (PARTITION BY feed ORDER BY sentiment DESC))::INTEGER AS rank, name AS term_id, sentiment AS rating
FROM latest
