-- include: results
WITH needed AS (
    SELECT DISTINCT feed, seq
    FROM (SELECT feed, seq FROM results QUALIFY row_number() OVER (PARTITION BY feed, name ORDER BY seq DESC, pos DESC) <= 2)
)
SELECT feed, seq, emitted_at, payload FROM records JOIN needed USING (feed, seq)
