-- include: results
SELECT feed, seq, pos, name AS term_id, sentiment AS rating, change FROM changes
