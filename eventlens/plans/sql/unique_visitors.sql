-- Distinct viewing users per clock hour.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM behavior WHERE behavior = 'pv' GROUP BY 1
