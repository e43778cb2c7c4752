-- include: terms
SELECT term_id, list_transform(synonyms, lambda s: lower(s)) AS synonyms_lower FROM terms
