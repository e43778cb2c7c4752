-- include: terms
WITH s AS (SELECT lower(syn) AS synonym, term_id FROM terms, unnest(synonyms) AS u(syn)),
g AS (SELECT synonym, list_sort(list_distinct(list(term_id))) AS term_ids FROM s GROUP BY synonym)
SELECT synonym, CASE WHEN len(term_ids) >= 2 THEN 'shared' ELSE 'unmatchable' END AS kind, term_ids
FROM g WHERE len(term_ids) >= 2 OR regexp_matches(synonym, '[ \t\n\x0B\f\r]')
