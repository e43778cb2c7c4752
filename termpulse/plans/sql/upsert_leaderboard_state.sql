-- include: results
SELECT feed, name AS term_id, sentiment AS rating, occurence AS mentions, change, seq AS last_seq, emitted_at AS last_update
FROM changes QUALIFY row_number() OVER (PARTITION BY feed, name ORDER BY seq DESC, pos DESC) = 1
