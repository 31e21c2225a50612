-- Views per item in 1 h windows sliding by 5 min (12 windows per view).
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), spread AS (
  SELECT item_id, (epoch_s // 300 - k) * 300 AS ws
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior = 'pv'
)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, count(*)::BIGINT AS view_count
FROM spread
GROUP BY ws, item_id
