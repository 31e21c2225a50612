-- Valid behaviour rows with a UTC event time.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT seq, user_id, item_id, category_id, behavior, ts FROM behavior
