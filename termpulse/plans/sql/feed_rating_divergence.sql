-- include: results
WITH a AS (SELECT name, sentiment FROM latest WHERE feed = 'primary.r000'),
     b AS (SELECT name, sentiment FROM latest WHERE feed = 'secondary.r000')
SELECT coalesce(a.name, b.name) AS term_id, a.sentiment AS rating_a, b.sentiment AS rating_b, a.sentiment - b.sentiment AS diff
FROM a FULL OUTER JOIN b ON a.name = b.name
