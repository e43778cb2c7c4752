records AS (
    SELECT DISTINCT ON (feed, seq) feed, seq, emitted_at, payload FROM feed_results
),
decodable AS (
    SELECT * FROM records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
elements AS (
    SELECT feed, seq, emitted_at, i AS pos, json_extract(payload, '$[' || i || ']') AS e
    FROM (SELECT *, unnest(range(json_array_length(payload)::BIGINT)) AS i FROM decodable)
),
results AS (
    SELECT feed, seq, emitted_at, pos::INTEGER AS pos, e ->> '$.name' AS name, e ->> '$.displayName' AS display_name,
           TRY_CAST(e ->> '$.sentiment' AS DOUBLE) AS sentiment, TRY_CAST(e ->> '$.occurence' AS BIGINT) AS occurence,
           e ->> '$.image' AS image, TRY_CAST(e ->> '$.retweets' AS INTEGER) AS retweets
    FROM elements
    WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
      AND json_type(e, '$.sentiment') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
),
latest AS (
    SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY feed, name ORDER BY seq DESC, pos DESC) = 1
),
changes AS (
    SELECT *, coalesce(sentiment - lag(sentiment) OVER (PARTITION BY feed, name ORDER BY seq, pos), 0) AS change FROM results
)
