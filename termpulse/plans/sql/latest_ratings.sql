-- include: results
SELECT feed, name AS term_id, display_name, image AS image_url, sentiment AS rating, occurence AS mentions,
       seq AS last_seq, emitted_at AS last_update
FROM latest
