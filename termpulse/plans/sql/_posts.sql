post_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, * FROM posts
),
english AS (
    SELECT *, regexp_replace(text, '^[^a-z]+|[^a-z]+$', '', 'g') AS cleaned FROM post_rows WHERE lang = 'en'
),
tokenized AS MATERIALIZED (
    SELECT *, list_sort(list_distinct(list_filter(regexp_split_to_array(cleaned, '[ \t\n\x0B\f\r]+'), lambda x: x <> ''))) AS tokens
    FROM english WHERE length(cleaned) > 0
),
token_rows AS (
    SELECT rid, unnest(tokens) AS tok FROM tokenized
)
