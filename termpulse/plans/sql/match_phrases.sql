-- include: terms, posts
WITH phrase_syns AS (
    SELECT DISTINCT term_id, list_filter(regexp_split_to_array(synonym, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS sw
    FROM term_synonyms
), seqs AS (
    SELECT rid, post_id, received_at, list_filter(regexp_split_to_array(cleaned, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w
    FROM tokenized
)
SELECT DISTINCT ON (s.rid, p.term_id) s.post_id, s.received_at, p.term_id
FROM seqs s JOIN phrase_syns p ON len(p.sw) > 0 AND len(p.sw) <= len(s.w)
 AND list_contains(list_transform(range(1, len(s.w) - len(p.sw) + 2), lambda i: s.w[i:i + len(p.sw) - 1] = p.sw), true)
