term_fields AS (
    SELECT line_no, line, string_split(line, chr(9)) AS f FROM term_lines WHERE line <> ''
),
terms AS (
    SELECT f[1] AS term_id, f[2] AS display_name,
           list_filter(string_split(f[3], ','), lambda s: s <> '') AS synonyms,
           f[4] AS image_url, line_no
    FROM term_fields
    WHERE len(f) >= 4 AND f[1] <> '' AND f[4] <> ''
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
),
term_synonyms AS (
    SELECT DISTINCT term_id, lower(s) AS synonym FROM terms, unnest(synonyms) AS u(s)
)
