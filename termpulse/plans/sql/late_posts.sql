WITH r AS (
    SELECT post_id, ts, received_at, epoch_us(ts) AS tu, epoch_us(received_at) AS ra FROM posts WHERE ts IS NOT NULL
), w AS (
    SELECT *, max(tu) OVER (ORDER BY ra RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000000 AS wm FROM r
)
SELECT post_id, ts, received_at, make_timestamp(wm) AS watermark FROM w WHERE tu < wm
