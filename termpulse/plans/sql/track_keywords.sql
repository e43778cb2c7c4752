-- include: terms
SELECT term_id, unnest(synonyms) AS keyword FROM terms
