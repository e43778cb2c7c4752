SELECT post_id, received_at, CASE WHEN ts IS NULL THEN 'missing_ts' ELSE 'missing_text' END AS reason
FROM posts WHERE ts IS NULL OR text IS NULL
