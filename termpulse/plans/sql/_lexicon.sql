lexicon_fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM lexicon_lines WHERE line <> ''
),
lexicon AS (
    SELECT f[1] AS word, TRY_CAST(f[2] AS INTEGER) AS score, line_no
    FROM lexicon_fields
    WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
)
